"""Impute missing product categories with a naive Bayes classifier.

The model is a table with one sparse vector of label weights per token. It stays distributed, so the
vocabulary does not have to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    explode,
    floor,
    isnotnull,
    lit,
    log,
    log1p,
    log2,
    map_entries,
    map_from_entries,
    map_zip_with,
    nullif,
    regexp_extract_all,
    struct,
    transform,
    when,
    zeroifnull,
)

from starloom.functions.text import normalized
from starloom.operators.joins import lookup
from starloom.operators.ordering import number_rows
from starloom.scratch import stage

# Pseudo-count, in products, that shrinks each token's label distribution toward the class priors,
# so that rare tokens have little influence.
SMOOTHING = 5.0


def predict_categories(products: DataFrame, holdout_divisor: int = 5) -> DataFrame:
    """Return ``label`` and ``predicted`` for unlabelled products and a holdout set.

    The newest ``1 / holdout_divisor`` of the labelled products is held out to estimate accuracy.
    """
    label = nullif(normalized("category"), lit("")).alias("label")
    examples = stage(
        products.select("product_id", label, _build_feature_tokens().alias("tokens"))
    )
    labelled = examples.where(isnotnull("label"))
    train_size = labelled.count()
    train_size -= train_size // holdout_divisor
    numbered = number_rows(labelled.select("product_id"), "place", ["product_id"])
    cutoff_id = (
        numbered.where(col("place") <= train_size).agg(F.max("product_id")).first()[0]
    )
    is_training = isnotnull("label") & (
        col("product_id") <= lit(cutoff_id).cast("long")
    )
    return _classify(
        examples.where(~is_training), examples.where(is_training), train_size
    )


def _build_feature_tokens() -> Column:
    """Build tokens from name words, categorical attributes and log2 price and weight buckets."""
    words = regexp_extract_all(normalized("name"), lit(r"[\p{L}\p{N}]+"), 0)
    attributes = {
        name: normalized(name) for name in ("material", "brand", "size", "color")
    }
    buckets = {name: floor(log2(name)).cast("string") for name in ("price", "weight")}
    prefixed_tokens = (
        when(value != "", concat(lit(f"{name}="), value))
        for name, value in (attributes | buckets).items()
    )
    return array_union(words, array_compact(array(*prefixed_tokens)))


def _classify(test_df: DataFrame, train_df: DataFrame, train_size: int) -> DataFrame:
    prior = col("prior")
    priors = stage(
        train_df.groupBy("label").agg((count("*") / max(train_size, 1)).alias("prior"))
    )
    majority_label = priors.agg(F.min(struct(-prior, "label"))["label"]).first()[0]

    # Weights are relative to a label never seen with the token, so unseen pairs need no entry.
    grouped = train_df.select("label", explode("tokens").alias("token")).groupBy(
        "token", "label"
    )
    entry = struct(struct("label", prior), log1p(col("count") / (SMOOTHING * prior)))
    vector = map_from_entries(collect_list(entry)).alias("vector")
    vectors = stage(
        lookup(grouped.count(), priors, "label").groupBy("token").agg(vector)
    )
    tokens = test_df.select("product_id", explode("tokens").alias("token"))
    predictions = (
        lookup(tokens, vectors, "token", "inner")
        .groupBy("product_id")
        .agg(_argmax_label(collect_list("vector")).alias("predicted"))
    )
    predicted = coalesce("predicted", lit(majority_label)).alias("predicted")
    return test_df.join(predictions, "product_id", "left").select(
        "product_id", "label", predicted
    )


def _argmax_label(vectors: Column) -> Column:
    """Sum the ``(label, prior) -> weight`` maps and return the highest-scoring label."""

    def add_vectors(acc: Column, vector: Column) -> Column:
        return map_zip_with(acc, vector, lambda _, a, b: zeroifnull(a) + zeroifnull(b))

    def sort_key(entry: Column) -> Column:
        # Round so that floating-point summation order cannot affect tie-breaking.
        score = F.round(log(entry["key"]["prior"]) + entry["value"], 9)
        return struct(-score, entry["key"]["label"].alias("label"))

    empty_map = create_map().cast("map<struct<label: string, prior: double>, double>")
    scores = map_entries(aggregate(vectors, empty_map, add_vectors))
    return array_min(transform(scores, sort_key))["label"]
