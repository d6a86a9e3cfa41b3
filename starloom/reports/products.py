"""Product reports: revenue rankings, market basket analysis and shelf-life violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    isnotnull,
    row_number,
    struct,
    when,
)

from starloom.functions.text import normalized
from starloom.operators.baskets import find_frequent_pairs
from starloom.operators.facts import filter_dated_sales, select_purchases, sales_totals
from starloom.operators.joins import lookup, lookup_all
from starloom.scratch import stage


def get_top_products(
    fact: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top products by revenue in each category, breaking ties by lowest ID.

    Spark limits each task to its ``top_n`` products per category before the window shuffle, so a
    large category is never shuffled to one task in full.
    """
    labels = products.select(
        "product_id", "name", normalized("category").alias("category")
    )
    product_totals = (
        fact.groupBy("product_id").agg(*sales_totals()).join(labels, "product_id")
    )
    rank_window = Window.partitionBy("category").orderBy(desc("revenue"), "product_id")
    return (
        product_totals.withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select("category", "place", "product_id", "name", "sales", "units", "revenue")
    )


def find_copurchased_products(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two baskets and compute their lift.

    A basket contains one customer's purchases in one store on one day.
    """
    basket_key = struct("customer_id", "store_id", "sale_date").alias("basket")
    purchases = select_purchases(fact.where(isnotnull("store_id")), dates)
    items = stage(purchases.select(basket_key, "product_id").distinct())
    num_baskets = items.select("basket").distinct().count()
    support_counts = items.groupBy("product_id").agg(
        count("*").cast("double").alias("holding")
    )
    pairs = lookup_all(
        stage(find_frequent_pairs(items)),
        [
            (support_counts, "product_id"),
            (support_counts.toDF("other_id", "other_holding"), "other_id"),
        ],
    )
    lift = col("baskets") * float(num_baskets) / (col("holding") * col("other_holding"))
    return pairs.select("product_id", "other_id", "baskets", lift.alias("lift"))


def find_sales_outside_shelf_life(
    fact: DataFrame, dates: DataFrame, products: DataFrame
) -> DataFrame:
    """Find sales after a product's expiry or before its release; expiry takes precedence."""
    shelf_lives = products.select("product_id", "release_date", "expiry_date")
    sales = filter_dated_sales(
        fact.select("sale_id", "date_id", "product_id", "store_id"), dates
    )
    days_late = datediff("sale_date", "expiry_date")
    days_early = datediff("release_date", "sale_date")
    return (
        lookup(sales, shelf_lives, "product_id", "inner")
        .where((days_late > 0) | (days_early > 0))
        .select(
            "sale_id",
            "product_id",
            "store_id",
            "sale_date",
            when(days_late > 0, "expired").otherwise("unreleased").alias("problem"),
            when(days_late > 0, days_late).otherwise(days_early).alias("days_outside"),
        )
    )
