"""Predefined queries that run the corpus operators over full tables in a data directory.

Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha1,
    sha2,
    size,
    struct,
    to_json,
)

from starloom.llm.arrays import from_list_array
from starloom.llm.chosen_path import ChosenPathJoin
from starloom.llm.cross_polytope import CrossPolytopeJoin
from starloom.llm.exact_dedup import find_exact_duplicates
from starloom.llm.line_dedup import drop_repeated_lines
from starloom.llm.mixing import MixResult, mix_sources
from starloom.llm.pseudo_likelihood import MaskedLanguageModel
from starloom.llm.sentence_pieces import PieceModel, round_trip_pieces
from starloom.llm.tasks import Columns, map_chunks
from starloom.llm.token_shards import TextEncoder, write_token_shards
from starloom.llm.toxicity import ToxicityModel
from starloom.llm.warc import write_warc
from starloom.operators.joins import lookup
from starloom.scratch import new_output_path, stage


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_piece_model() -> PieceModel:
    return PieceModel.from_file(get_tokenizer_path("piece_bpe_32k.model"))


def build_training_mix(docs: DataFrame) -> MixResult:
    """Mix sources with cycling weights of 3, 1 and 2, a 1.5x word budget and at most two epochs."""
    return mix_sources(docs, weights=(3, 1, 2), budget_share=1.5, max_epochs=2)


def is_held_out() -> Column:
    """Flag a deterministic 20% holdout set whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return ToxicityModel.train(docs, labels.where(~is_held_out()))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest id and the size of each document's exact-duplicate group."""
    digest = sha2(coalesce("text", lit("")), 256).alias("text_sha256")
    flagged = find_exact_duplicates(
        read_table(spark, data_dir, "documents"), "largest", [digest]
    )
    return flagged.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards, then read back each document's offset, token count and checksum."""

    def compute_checksums(batch: pa.RecordBatch) -> Columns:
        ids, offsets = from_list_array(batch["ids"])
        ids = ids.astype("<u4")
        checksums = [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)]
        return batch["doc_id"], batch["start"], batch["ids"].value_lengths(), checksums

    encoder = TextEncoder.from_file(
        get_tokenizer_path("word_bpe_49k.json"), end_id=2, by_words=True
    )
    docs = read_table(spark, data_dir, "documents")
    stored_docs = write_token_shards(
        docs, new_output_path(spark, "tokens"), encoder
    ).documents()
    return map_chunks(
        stored_docs,
        compute_checksums,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count and cluster at Jaccard >= 0.8 on five-word shingles."""
    return ChosenPathJoin().classes(read_table(spark, data_dir, "documents"))


def pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on all documents and use it to score each one."""
    docs = read_table(spark, data_dir, "documents")
    scored = MaskedLanguageModel.train(docs).score(docs)
    return scored.select("doc_id", "n_words", "log_likelihood", "perplexity")


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count and connected component at cosine similarity >= 0.95."""
    return CrossPolytopeJoin().components(read_table(spark, data_dir, "embeddings"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and resolve each revisit record to its response."""
    archive = write_warc(
        read_table(spark, data_dir, "pages"), new_output_path(spark, "warc")
    )
    payload_size = length("payload").cast("long").alias("payload_bytes")
    payload_stats = struct(payload_size, sha1("payload").alias("payload_digest")).alias(
        "own"
    )
    records = stage(
        archive.records().select(
            "page_id", "record_type", "record_id", "refers_to", payload_stats
        )
    )
    responses = records.where(col("record_type") == "response")
    originals = responses.select(
        col("record_id").alias("refers_to"), col("page_id").alias("original"), "own"
    )
    revisits = records.where(col("record_type") == "revisit").drop("own")
    resolved = lookup(revisits, originals.dropDuplicates(["refers_to"]), "refers_to")
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", "own.*", "record_type", col("original").alias("refers_to")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines shared by 3+ documents; return line counts and the cleaned text's hash."""
    cleaned = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document; return its token count and hashes of the ids and text."""
    decoded = round_trip_pieces(
        read_table(spark, data_dir, "documents"), load_piece_model()
    )
    return decoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity model trained without the holdout labels."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored = train_toxicity_model(docs, data_dir).score(docs)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count in the training mix alongside its source's target."""
    return build_training_mix(read_table(spark, data_dir, "documents")).report()
