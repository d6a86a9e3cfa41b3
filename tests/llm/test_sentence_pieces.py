from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starloom.llm.backtracking import BacktrackingEncoder
from starloom.llm.queries import load_piece_model, get_tokenizer_path
from starloom.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tests.support import values


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=get_tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return load_piece_model()


@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=5), st.integers(0, 4), min_size=1
    ),
    st.text("abcd", max_size=40),
)
@settings(max_examples=500, deadline=None)
def test_backtracking_matches_bpe_merge_with_ties_and_unreachable_pieces(scores, text):
    encoder = BacktrackingEncoder(scores)
    assert encoder.split(text) == encoder.merge(text)


def test_encode_matches_sentencepiece(model, library):
    rng = Random(1)
    pieces = [library.id_to_piece(n) for n in range(library.vocab_size())]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(6))) for _ in range(5000)]
    texts += [
        "".join(rng.choices(pieces[259:900], k=8)).replace("▁", "") for _ in range(2000)
    ]
    texts += [
        unit * n + "x"
        for unit in (" ", "-", "=", "a", "ab", "\n", "\r")
        for n in range(70)
    ]
    texts += [chr(code) for code in range(0, 0xD000, 13)]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decode_matches_sentencepiece_for_arbitrary_ids(model, library):
    rng = Random(2)
    space_id = library.piece_to_id("▁")
    common_ids = [
        0,
        1,
        2,
        space_id,
        259,
        272,
        *(3 + byte for byte in " é€🐾▁".encode()),
    ]
    pools = [common_ids, range(259), range(32_000)]
    sequences = [
        rng.choices(rng.choice(pools), k=rng.randrange(8)) for _ in range(6000)
    ]
    assert model.decode(pa.array(sequences)) == [
        library.decode(ids) for ids in sequences
    ]


def test_decode_handles_null_and_out_of_range_ids(model, library):
    assert model.decode(pa.array([None, [None, -1, 10**6]])) == [
        "",
        library.decode([0, 0, 0]),
    ]


def test_edge_case_rows_round_trip(spark, library):
    texts = [*EDGE_CASE_TEXTS, random_text(Random(3), 100_000), "a" * 100_000]
    rows = [(None, "no id"), (-1, "twice"), (-1, "twice"), *enumerate(texts)]
    decoded = decode_pieces(
        encode_pieces(documents(spark, rows), load_piece_model()), load_piece_model()
    )
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    actual = values(decoded, "doc_id", "ids", "decoded")
    assert actual == [(doc_id, ids, library.decode(ids)) for doc_id, ids in expected]


def test_rejects_non_bpe_model(tmp_path):
    # A later trainer section overrides the first; this one declares a unigram model.
    unigram = (
        Path(get_tokenizer_path("piece_bpe_32k.model")).read_bytes()
        + b"\x12\x02\x18\x01"
    )
    (tmp_path / "other.model").write_bytes(unigram)
    with pytest.raises(ValueError, match="must be of type BPE"):
        PieceModel.from_file(f"{tmp_path}/other.model")
