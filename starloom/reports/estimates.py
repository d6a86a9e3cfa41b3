"""Approximate aggregations using mergeable, bounded-memory sketches."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    trunc,
    xxhash64,
)

from starloom.functions.numbers import approx_most_frequent
from starloom.functions.text import natural_key, normalized
from starloom.model import DIMENSIONS, Dimension
from starloom.operators.facts import (
    filter_dated_sales,
    is_known_customer,
    with_category,
)
from starloom.operators.joins import lookup

# 2**14 HyperLogLog registers: at most 16 KB and a standard error of 0.8%.
HLL_PRECISION = 14

# This many counters keeps each key's count error below 0.1% of all rows. A 0.75% threshold
# therefore reports every key with at least 1% of the rows, and none with less than 0.5%.
MAX_TRACKED_KEYS = 4096
HOT_KEY_SHARE = 0.0075

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000


def estimate_dimension_sizes(raw_sales: DataFrame) -> DataFrame:
    """Estimate the cardinality of each dimension from raw sales in a single pass."""

    def estimate_cardinality(dimension: Dimension) -> Column:
        # Hash first: the sketch ignores empty strings, but a blank email also counts as a member.
        key = xxhash64(natural_key(*dimension.key_fields))
        return hll_sketch_estimate(hll_sketch_agg(key, HLL_PRECISION)).alias(
            dimension.name
        )

    return _aggregate_per_dimension(
        raw_sales, map(estimate_cardinality, DIMENSIONS), "members"
    ).select("dim_name", "rows_read", "members")


def find_hot_keys(raw_sales: DataFrame, min_share: float = HOT_KEY_SHARE) -> DataFrame:
    """Find natural keys with an estimated row share of at least ``min_share``, in a single pass."""
    sketches = (
        approx_most_frequent(
            natural_key(*dim.key_fields), int(2 / min_share), MAX_TRACKED_KEYS
        ).alias(dim.name)
        for dim in DIMENSIONS
    )
    return (
        _aggregate_per_dimension(raw_sales, sketches, "keys")
        .select(
            "dim_name",
            inline("keys").alias("natural_key", "estimated_rows"),
            "rows_read",
        )
        .where(col("estimated_rows") >= col("rows_read") * min_share)
    )


def estimate_sale_quantiles(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of sale totals per product category."""
    percentiles = (50, 90, 99)
    totals = fact.select("product_id", "total_price").where(isnotnull("total_price"))
    quantiles = percentile_approx(
        "total_price", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    quantile_cols = (quantiles[i].alias(f"p{p}") for i, p in enumerate(percentiles))
    by_category = with_category(totals, products).groupBy("category")
    return by_category.agg(count("*").alias("sales"), *quantile_cols)


def build_monthly_reach_sketches(
    fact: DataFrame, dates: DataFrame, stores: DataFrame
) -> DataFrame:
    """Count ``sales`` and build an HLL ``sketch`` of customers per store country and month."""
    sales = filter_dated_sales(fact.where(is_known_customer()), dates)
    countries = stores.select("store_id", normalized("country").alias("country"))
    return (
        lookup(sales, countries, "store_id")
        .fillna("", ["country"])
        .groupBy("country", trunc("sale_date", "month").alias("month_start"))
        .agg(
            count("*").alias("sales"),
            hll_sketch_agg("customer_id", HLL_PRECISION).alias("sketch"),
        )
    )


def estimate_customer_reach(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers per country by month, quarter and year."""
    periods = (
        struct(
            lit(grain).alias("grain"), trunc("month_start", grain).alias("period_start")
        )
        for grain in ("month", "quarter", "year")
    )
    return (
        sketches.select("country", inline(array(*periods)), "sales", "sketch")
        .groupBy("country", "grain", "period_start")
        .agg(
            F.sum("sales").alias("sales"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
    )


def _aggregate_per_dimension(
    df: DataFrame, aggregates: Iterable[Column], value_col: str
) -> DataFrame:
    """Compute aggregates aliased by dimension name and unpivot them to one row per dimension."""
    wide = df.agg(count("*").alias("rows_read"), *aggregates)
    return wide.unpivot(
        "rows_read", [dimension.name for dimension in DIMENSIONS], "dim_name", value_col
    )
