"""Rebuild the change history of last-write-wins dimensions from decoded sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, lit, struct

from starloom.functions.dates import parse_iso_date
from starloom.functions.numbers import round_half_up
from starloom.model import PRICE, Dimension
from starloom.operators.dimensions import filter_with_dimension_id, offered_row
from starloom.operators.joins import lookup, union_all
from starloom.operators.ordering import (
    running_max,
    range_partition_rows,
    running_min,
    total,
)
from starloom.scratch import stage


def build_member_versions(sales: DataFrame, dimension: Dimension) -> DataFrame:
    """Build SCD Type 2 history, starting a new version whenever a member's attributes change.

    A version is valid from ``from_offset`` until ``to_offset``, which is null while it is current.
    """
    id_column = dimension.id_column
    candidates = filter_with_dimension_id(sales, dimension).select(
        id_column, "msg_offset", "sent_at", offered_row(dimension).alias("row")
    )
    versions = (
        range_partition_rows(stage(candidates), ["msg_offset"], [id_column])
        .with_preceding(previous=running_max(struct("msg_offset", "row")))
        .where(~equal_null("row", "previous.row"), drop=["previous"])
        .with_preceding(earlier=total(lit(1)))
        .with_following(to_offset=running_min("msg_offset"))
    )
    return versions.rows().select(
        id_column,
        (col("earlier") + 1).cast("int").alias("version_no"),
        "row.*",
        col("sent_at").alias("valid_from"),
        col("msg_offset").alias("from_offset"),
        "to_offset",
    )


def extract_price_quotes(sales: DataFrame) -> DataFrame:
    """Extract positive product prices from sales. A price of 0 means unknown and is excluded."""
    price = round_half_up(col("product_price"), PRICE).alias("price")
    quotes = sales.select("msg_offset", "sent_at", "product_id", price)
    return quotes.where(col("product_id").isNotNull() & (col("price") > 0))


def price_changes(quotes: DataFrame, known_prices: DataFrame) -> DataFrame:
    """Return quotes that change a product's price, using ``known_prices`` as the baseline."""
    baseline_prices = known_prices.join(
        quotes.select("product_id").distinct(), "product_id", "left_semi"
    )
    # A baseline price has a null offset, so it sorts before the product's quotes.
    timeline = range_partition_rows(
        union_all([quotes, baseline_prices]), ["msg_offset"], ["product_id"]
    )
    with_previous = timeline.with_preceding(
        previous=running_max(struct("msg_offset", "price"))
    ).rows()
    return with_previous.where(col("price") != col("previous.price")).select(
        "msg_offset",
        "product_id",
        "sent_at",
        col("previous.price").alias("old_price"),
        col("price").alias("new_price"),
    )


def prices_as_of_sale(sales: DataFrame) -> DataFrame:
    """Join each dated sale to its product's latest quoted price as of the end of the sale date.

    Quotes and sales are first aggregated to one row per product and day, so the window runs over
    days rather than messages. This avoids skew from best-selling products.
    """
    sale_date = parse_iso_date("sale_date_sql").alias("sale_date")
    sales = stage(
        sales.where(col("product_id").isNotNull()).select(
            "msg_offset", "sent_at", "product_id", "product_price", sale_date
        )
    )
    join_keys = ["product_id", "sale_date"]
    dated_sales = sales.select("msg_offset", *join_keys).dropna()
    quotes = extract_price_quotes(sales).select(
        "product_id",
        col("sent_at").cast("date").alias("sale_date"),
        struct("sent_at", "msg_offset", "price").alias("quote"),
    )
    latest_quote = F.max("quote").over(
        Window.partitionBy("product_id").orderBy("sale_date")
    )
    daily_prices = (
        union_all([quotes, dated_sales.select(join_keys)])
        .groupBy(join_keys)
        .agg(F.max("quote").alias("quote"))
        .withColumn("quote", latest_quote)
    )
    return lookup(dated_sales, daily_prices, join_keys).select(
        "msg_offset",
        *join_keys,
        col("quote.price").alias("price_as_of"),
        col("quote.msg_offset").alias("quote_offset"),
    )
