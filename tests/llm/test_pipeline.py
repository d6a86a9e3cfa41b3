"""End-to-end corpus pipeline tests. The insults in these documents are synthetic test data."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from starloom.llm.queries import get_tokenizer_path
from tests.llm.corpus import documents, random_text
from tests.support import make_df, values


def write_inputs(
    spark, directory: Path, rows: list[tuple], labels: list[tuple]
) -> DataFrame:
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs.write.parquet(f"{directory}/documents.parquet")
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{directory}/labels.parquet"
    )
    return spark.read.parquet(f"{directory}/documents.parquet")


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = Random(1)
    footer = "All rights reserved by nobody"
    texts = dict(enumerate(random_text(rng, 60) for _ in range(100)))
    texts |= {n: f"{texts[n]} you idiot" for n in range(20)}
    texts |= {n: f"{texts[n]}\n{footer}" for n in (30, 31, 32)}
    texts |= {100: f"1d10t\n{footer}", 101: f"{texts[40]} again", 102: None, 103: ""}
    texts[104] = random_text(rng, 20_000)
    rows = [(n, text, f"s{n % 2}") for n, text in texts.items()]
    rows += [(None, "nameless", None), rows[50]]
    docs = write_inputs(spark, tmp_path, rows, [(n, int(n < 20)) for n in range(100)])

    results = [docs]
    for name, run_stage in corpus_pipeline.STAGES:
        run_stage(spark, results[-1], str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        results.append(spark.read.parquet(f"{tmp_path}/{name}"))
    _, non_toxic, line_deduped, doc_deduped, mixed, encoded = results
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    assert values(non_toxic, "doc_id") == [
        None,
        *sorted([*range(20, 100), 50]),
        101,
        102,
        103,
        104,
    ]
    assert values(line_deduped.where(col("text").contains(footer)), "doc_id") == [32]
    assert values(line_deduped.exceptAll(non_toxic), "doc_id") == [30, 31]
    assert line_deduped.where("NOT n_chars <=> length(text)").isEmpty()
    assert values(doc_deduped, "doc_id") == [None, *range(20, 100), 102, 104]
    assert set(Counter(values(mixed)).values()) == {1, 2}
    assert set(values(mixed)) <= set(values(doc_deduped))
    processor = SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )
    expected = [
        (n, processor.encode(text or "")) for n, text in values(mixed, "doc_id", "text")
    ]
    assert values(encoded, "doc_id", "ids") == expected


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_inputs(spark, tmp_path, [], [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and {"doc_id", "ids", "n_tokens"} < set(result.columns)
