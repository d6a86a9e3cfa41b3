"""Exact product co-occurrence counts for market baskets of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    equal_null,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from starloom.operators.joins import lookup, lookup_all, union_all
from starloom.operators.planning import get_shuffle_partitions
from starloom.scratch import stage

# Baskets with more products than this are split into hash buckets of roughly this size.
PART_SIZE = 128

PAIR_COLUMNS = ["product_id", "other_id"]


def find_frequent_pairs(items: DataFrame, bucket_size: int = PART_SIZE) -> DataFrame:
    """Return the pairs ``product_id`` < ``other_id`` that co-occur in at least two ``baskets``.

    ``items`` must have distinct (``basket``, ``product_id``) rows and is scanned several times.

    A huge basket would yield a quadratic number of pairs, nearly all occurring only once. To avoid
    this, a product is excluded from its largest basket if that is at least as big as its other
    large baskets combined. A pair loses at most one shared basket (its largest), so every frequent
    pair is still generated. Its count is then corrected by checking the excluded basket.
    """
    basket_sizes = items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = stage(basket_sizes.where(col("size") > bucket_size))
    if large_baskets.isEmpty():
        counts = _count_pairs(_explode_pairs(_collect_products(items, "basket")))
        return counts.where(col("baskets") > 1)

    large_items = stage(lookup(items, large_baskets, "basket", "inner"))
    largest = F.max(struct("size", "basket")).alias("largest")
    per_product = large_items.groupBy("product_id").agg(
        largest, F.sum("size").alias("all_sizes")
    )
    is_dominant = col("largest.size") * 2 >= col("all_sizes")
    exclusions = stage(per_product.where(is_dominant).drop("all_sizes"))
    is_excluded = equal_null("basket", "largest.basket")
    remaining_items = lookup(large_items, exclusions, "product_id").where(~is_excluded)
    small_baskets = _collect_products(
        lookup(items, large_baskets, "basket", "left_anti"), "basket"
    )
    pairs = union_all(
        [
            _explode_pairs(small_baskets),
            _explode_large_basket_pairs(remaining_items, bucket_size),
        ]
    )
    counts = stage(_count_pairs(pairs))
    frequent_counts = [
        counts.where(col("baskets") > 1),
        _add_excluded_basket_counts(counts, exclusions, large_items),
    ]
    return (
        union_all(frequent_counts)
        .groupBy(PAIR_COLUMNS)
        .agg(F.max("baskets").alias("baskets"))
    )


def _collect_products(items: DataFrame, *group_columns: str) -> DataFrame:
    return items.groupBy(*group_columns).agg(
        collect_list("product_id").alias("products")
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    pair_key = least(*PAIR_COLUMNS).alias("product_id"), greatest(*PAIR_COLUMNS).alias(
        "other_id"
    )
    return pairs.groupBy(*pair_key).agg(count("*").alias("baskets"))


def _explode_pairs(product_lists: DataFrame) -> DataFrame:
    exploded = product_lists.select(
        "products", posexplode("products").alias("place", "product_id")
    )
    later_products = F.slice("products", col("place") + 2, size("products"))
    return exploded.select("product_id", explode(later_products).alias("other_id"))


def _explode_large_basket_pairs(items: DataFrame, bucket_size: int) -> DataFrame:
    """Generate product pairs for large baskets, using a separate row per pair of hash buckets."""
    bucket = col("part")
    num_buckets = col("part_count")
    bucketed_items = items.withColumn(
        "part_count", ceil(col("size") / bucket_size)
    ).withColumn("part", pmod(xxhash64("product_id"), num_buckets))
    buckets = stage(_collect_products(bucketed_items, "basket", "part_count", "part"))
    join_keys = ["basket", "low", "high"]
    # Set the partition count explicitly: Spark would coalesce these few rows despite their fan-out.
    replicated = (
        buckets.withColumn("partner", explode(sequence(lit(0), num_buckets - 1)))
        .withColumns(
            {"low": least(bucket, "partner"), "high": greatest(bucket, "partner")}
        )
        .repartition(get_shuffle_partitions(items), *join_keys)
    )
    lower = replicated.where(bucket < col("partner")).select(*join_keys, "products")
    upper = replicated.where(bucket > col("partner")).select(
        *join_keys, col("products").alias("others")
    )
    cross_bucket_pairs = (
        lower.hint("merge")
        .join(upper, join_keys)
        .select("others", explode("products").alias("product_id"))
        .select("product_id", explode("others").alias("other_id"))
    )
    return union_all([_explode_pairs(buckets), cross_bucket_pairs])


def _add_excluded_basket_counts(
    counts: DataFrame, exclusions: DataFrame, large_items: DataFrame
) -> DataFrame:
    """Return the pairs that also co-occur in an excluded basket, with their counts incremented.

    If both products have an excluded basket, only the smaller basket can contain both.
    """
    other_exclusions = exclusions.toDF("other_id", "other_largest")
    joined = lookup_all(
        counts, [(exclusions, "product_id"), (other_exclusions, "other_id")]
    )
    excluded_basket = least("largest", "other_largest")
    probe_product_id = when(
        excluded_basket == col("largest"), col("other_id")
    ).otherwise(col("product_id"))
    candidates = joined.where(excluded_basket.isNotNull()).select(
        *counts.columns,
        excluded_basket["basket"].alias("basket"),
        probe_product_id.alias("guest"),
    )
    basket_items = large_items.select("basket", col("product_id").alias("guest"))
    matched_pairs = lookup(candidates, basket_items, ["basket", "guest"], "left_semi")
    return matched_pairs.select(*PAIR_COLUMNS, (col("baskets") + 1).alias("baskets"))
