from __future__ import annotations

import json
from itertools import accumulate
from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm.bits import BitVector
from starloom.llm.queries import get_tokenizer_path
from starloom.llm.token_shards import Shard, TextEncoder, write_token_shards
from starloom.llm.wavelet import WaveletMatrix
from starloom.llm.words import WordCache
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tests.support import make_df, values


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))


def load_word_encoder() -> TextEncoder:
    return TextEncoder.from_file(
        get_tokenizer_path("word_bpe_49k.json"), 2, by_words=True
    )


@given(st.lists(st.booleans(), max_size=300))
@settings(deadline=None)
def test_bit_vector_rank_and_select(bits):
    bits = np.array(bits, bool)
    vector = BitVector.of(bits)
    assert vector.rank(np.arange(len(bits) + 1)).tolist() == [0, *bits.cumsum()]
    for bit in (False, True):
        positions = np.flatnonzero(bits == bit)
        assert (
            vector.select(bit, np.arange(len(positions))).tolist() == positions.tolist()
        )


@pytest.mark.parametrize(
    ("size", "kinds"), [(1, 1), (64, 1), (128, 2), (999, 256), (150_000, 257)]
)
def test_wavelet_matrix_queries_match_source_array(size, kinds):
    rng = np.random.default_rng(size)
    ids = rng.permutation(np.arange(size) % kinds) * 300
    matrix = WaveletMatrix.of(ids)
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(np.arange(size)), ids)
    for token in (ids[0], ids.max(), 7):
        assert np.array_equal(matrix.occurrences(token), np.flatnonzero(ids == token))
        assert np.array_equal(
            matrix.rank(token, np.arange(1, size + 1)), (ids == token).cumsum()
        )


def test_per_word_encoding_matches_full_text_encoding(tokenizer):
    rng = Random(1)
    alphabet = "".join(filter(None, EDGE_CASE_TEXTS))
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(2000)]
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [2] for text in texts
    ]
    assert load_word_encoder()(pa.array(texts)).to_pylist() == expected


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    path = get_tokenizer_path("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        TextEncoder.from_file(path, 50256, by_words=True)
    (ids,) = TextEncoder.from_file(path, 50256)(pa.array(["a  b\n"])).to_pylist()
    assert ids == Tokenizer.from_file(path).encode("a  b\n").ids + [50256]


def test_word_cache_eviction_does_not_change_results():
    cache = WordCache(
        lambda words: pa.array([word * 2 for word in words], pa.string()), 200
    )
    for start in range(0, 60, 7):
        words = [str(n) for n in range(start, start + 20)]
        assert cache(pa.array(words)).to_pylist() == [word * 2 for word in words]


def test_shards_return_documents_token_counts_and_positions(
    spark, at_scale, tokenizer, tmp_path
):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 40_000),
        *(random_text(rng, 30) for _ in range(60)),
    ]
    rows = [
        (None, "no id"),
        (-1, "same id"),
        (-1, "same id"),
        (-1, "twice"),
        *enumerate(texts),
    ]
    docs = documents(spark, rng.sample(rows, len(rows)))
    shards = write_token_shards(
        docs, f"{tmp_path}/a b", load_word_encoder(), shard_tokens=400
    )
    assert shards.manifest.count() > 12

    ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in rows
    ]
    expected = list(
        zip((doc_id for doc_id, _ in rows), accumulate(map(len, ids), initial=0), ids)
    )
    assert values(shards.documents()) == expected

    token, stream = ids[-1][0], sum(ids, [])
    occurrences = [
        (d, n, start + n)
        for d, start, tokens in expected
        for n, t in enumerate(tokens)
        if t == token
    ]
    assert values(shards.occurrences(token)) == occurrences
    counts = [
        (doc_id, tokens.count(token))
        for doc_id, _, tokens in expected
        if token in tokens
    ]
    assert values(shards.count(token)) == counts
    positions = range(-50, len(stream) + 50, 37)
    actual = shards.tokens_at(
        make_df(spark, [(n,) for n in positions], "position long")
    )
    assert values(actual) == [(n, stream[n]) for n in positions if 0 <= n < len(stream)]

    with pytest.raises(FileExistsError):
        write_token_shards(docs, f"{tmp_path}/a b", load_word_encoder())


def test_shard_compresses_ids_and_detects_corruption():
    ids = load_word_encoder()(pa.array([random_text(Random(3), 20_000)]))
    serialized = Shard.of(pa.array([1]), ids).to_bytes()
    assert len(serialized) < 1.1 * len(ids.flatten())
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(serialized[:5000] + bytes(8) + serialized[5008:])


def test_only_complex_words_use_full_tokenizer_pipeline(tokenizer):
    complex_words = ["it's", "na\u00efve", "R2D2", "wait...", "<|endoftext|>"]
    text = " ".join(["Plain", "WORDS,", *complex_words, "zzxqy?", "words"])
    encoder = load_word_encoder()
    with mock.patch.object(
        encoder, "_tokenize", wraps=encoder._tokenize
    ) as tokenize_spy:
        (ids,) = encoder(pa.array([text])).to_pylist()
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [2]
    assert [
        word for call in tokenize_spy.call_args_list for word in call.args[0]
    ] == complex_words


def test_simple_words_respect_added_tokens_and_normalizer_config(tokenizer):
    extended = Tokenizer.from_str(tokenizer.to_str())
    extended.add_special_tokens(["Pla"])
    cased = Tokenizer.from_str(
        json.dumps(json.loads(tokenizer.to_str()) | {"normalizer": None})
    )
    for variant in (extended, cased):
        (ids,) = TextEncoder(variant.to_str(), 2, by_words=True)(
            pa.array(["Plain."])
        ).to_pylist()
        assert ids == variant.encode("Plain.", add_special_tokens=False).ids + [2]
