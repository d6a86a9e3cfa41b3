"""Tests for the predefined corpus queries on sample and empty tables."""

from __future__ import annotations

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starloom.llm import queries, queries_sql
from tests.support import assert_same_table, data_dir, run_sql

QUERIES_WITH_SQL = "exact_dedup ngram_jaccard_join embedding_near_dedup warc_round_trip line_dedup".split()
QUERIES_WITHOUT_SQL = "token_shards pseudo_likelihood sentencepiece_round_trip toxicity source_mix".split()


def run_all_queries(spark, directory: str) -> dict[str, pa.Table]:
    def run(name: str) -> pa.Table:
        result = getattr(queries, name)(spark, directory).toArrow()
        return result.sort_by(result.column_names[0])

    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL,
                pool.map(run, QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL),
            )
        )


def sample(name: str) -> pa.Table:
    return pq.read_table(f"{data_dir('sf0.01')}/{name}.parquet")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def results(spark) -> dict[str, pa.Table]:
    return run_all_queries(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def texts() -> list[str]:
    return sample("documents").sort_by("doc_id")["text"].fill_null("").to_pylist()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, name):
    expected = run_sql(getattr(queries_sql, name.upper()), data_dir("sf0.01"))
    assert_same_table(results[name], expected)


def test_token_shards_match_tokenizer_output(results, texts):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path("word_bpe_49k.json"))
    start = 0
    for row, text in zip(results["token_shards"].to_pylist(), texts, strict=True):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        checksum = zlib.crc32(b"".join(n.to_bytes(4, "little") for n in ids))
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (
            start,
            len(ids),
            checksum,
        )
        start += len(ids)


def test_sentencepiece_round_trip_matches_library(results, texts):
    processor = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path("piece_bpe_32k.model")
    )
    rows = results["sentencepiece_round_trip"].drop("doc_id").to_pylist()
    for row, ids in zip(rows, processor.encode(texts), strict=True):
        digests = sha256(",".join(map(str, ids))), sha256(processor.decode(ids))
        assert tuple(row.values()) == (len(ids), *digests)


def test_scoring_and_mixing_count_all_words(results, texts):
    sizes = [len(text.encode().split()) for text in texts]
    assert results["pseudo_likelihood"]["n_words"].to_pylist() == sizes
    assert results["source_mix"]["size"].to_pylist() == sizes
    assert sum(results["source_mix"]["taken"].to_pylist()) == pytest.approx(
        1.5 * sum(sizes), 0.02
    )


def test_toxicity_error_rate_is_low_on_held_out_labels(results):
    scored = (
        results["toxicity"]
        .join(sample("labels"), "doc_id", join_type="inner")
        .to_pylist()
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in scored
    )
    held_out = [row for row in scored if row["held_out"]]
    num_errors = sum(row["predicted"] != row["toxic"] for row in held_out)
    assert num_errors <= sum(row["toxic"] for row in held_out) / 2


def test_held_out_labels_do_not_leak_into_scores(spark, results, tmp_path):
    flipped = [
        (
            row | {"toxic": 1 - row["toxic"]}
            if zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
            else row
        )
        for row in sample("labels").to_pylist()
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    pq.write_table(
        sample("documents").select(["doc_id", "text"]), tmp_path / "documents.parquet"
    )
    scores = queries.toxicity(spark, str(tmp_path)).toArrow().sort_by("doc_id")["score"]
    assert scores.to_pylist() == results["toxicity"]["score"].to_pylist()


def test_empty_tables_return_empty_results_with_same_schema(spark, results, tmp_path):
    for name in ("documents", "embeddings", "pages", "labels"):
        pq.write_table(sample(name)[:0], tmp_path / f"{name}.parquet")
    for name, result in run_all_queries(spark, str(tmp_path)).items():
        assert (result.num_rows, result.schema) == (0, results[name].schema), name
