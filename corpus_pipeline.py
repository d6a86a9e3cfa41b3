"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from starloom.llm.chosen_path import ChosenPathJoin
from starloom.llm.line_dedup import drop_repeated_lines
from starloom.llm.queries import (
    load_piece_model,
    read_table,
    train_toxicity_model,
    build_training_mix,
)
from starloom.llm.sentence_pieces import encode_pieces
from starloom.scratch import new_output_path, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more. Null and empty texts are kept."""
    return train_toxicity_model(docs, sf_dir).drop_toxic(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and recompute ``n_chars`` for the documents that changed.

    All rows are kept, even if their text becomes empty. Null text stays null.
    """
    deduped = drop_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    updated = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars", length("text").cast(dict(docs.dtypes)["n_chars"])
        )
    row = when(col("n_dropped") > 0, updated).otherwise(col("row"))
    return deduped.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, from each cluster of near-duplicates.

    Texts with no words form a single cluster. Rows with a null id are kept.
    """
    return ChosenPathJoin().drop_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times for the training mix. Null counts as a separate source."""
    return build_training_mix(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids`` and ``n_tokens``. Null text produces no tokens."""
    encoded = encode_pieces(docs, load_piece_model())
    return encoded.withColumn("n_tokens", size("ids").cast("long")).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedup_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("source_mix", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written as Parquet and read back."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = new_output_path(spark, "pipeline")
    for name, transform in STAGES:
        with scratch_scope(spark):
            transform(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
