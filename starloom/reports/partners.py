"""Seller and supplier performance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull

from starloom.functions.numbers import safe_divide, sum_money
from starloom.functions.text import normalized
from starloom.model import BLANK_ID
from starloom.operators.facts import sales_totals
from starloom.operators.joins import lookup, lookup_all
from starloom.operators.ordering import range_partition_rows, total
from starloom.scratch import stage


def seller_ranking(fact: DataFrame, sellers: DataFrame) -> DataFrame:
    """Rank sellers by revenue within each country; ties share a rank.

    Ranking runs over range-partitioned distinct revenue values, which avoids skew from a large
    country or from many sellers with no sales.
    """
    totals = fact.groupBy("seller_id").agg(*sales_totals()).drop("units")
    seller_totals = stage(
        sellers.where(col("seller_id") != BLANK_ID)
        .select("seller_id", normalized("country").alias("country"))
        .join(totals, "seller_id", "left")
        .fillna(0)
    )
    rank_keys = ["country", "revenue"]
    tie_counts = (
        seller_totals.groupBy(rank_keys)
        .count()
        .withColumn("richest_first", -col("revenue"))
    )
    ranks = range_partition_rows(
        tie_counts, ["richest_first"], ["country"]
    ).with_preceding(ahead=total("count"))
    country_totals = seller_totals.groupBy("country").agg(
        F.sum("revenue").alias("country_revenue")
    )
    return lookup_all(
        seller_totals, [(ranks.rows(), rank_keys), (country_totals, "country")]
    ).select(
        *seller_totals.columns,
        (col("ahead") + 1).alias("place"),
        safe_divide(col("revenue"), col("country_revenue")).alias("country_share"),
    )


def supplier_scorecard(
    fact: DataFrame, suppliers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute totals, distinct product and store counts, and mean product rating per supplier."""
    supplier_sales = fact.where(isnotnull("supplier_id"))
    # A rating of 0 means unknown.
    ratings = products.select("product_id", "rating").where(col("rating") != 0)
    per_product = stage(
        supplier_sales.groupBy("supplier_id", "product_id").agg(*sales_totals())
    )
    totals = (
        lookup(per_product, ratings, "product_id")
        .groupBy("supplier_id")
        .agg(
            F.sum("sales").alias("sales"),
            F.sum("units").alias("units"),
            sum_money("revenue").alias("revenue"),
            count("product_id").alias("products"),
            safe_divide(F.sum("rating"), count("rating")).alias("mean_rating"),
        )
    )
    store_counts = supplier_sales.groupBy("supplier_id").agg(
        count_distinct("store_id").alias("stores")
    )
    metric_cols = ["sales", "units", "revenue", "products", "stores"]
    return (
        suppliers.join(totals, "supplier_id", "left")
        .join(store_counts, "supplier_id", "left")
        .select("supplier_id", "name", *metric_cols, "mean_rating")
        .fillna(0, metric_cols)
    )
