"""Star schema maintenance: inferred members, deduplication, ID repair and monthly partitioning."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, equal_null, lit, trunc

from starloom.audits.identity import extract_member_keys
from starloom.audits.integrity import find_missing_members
from starloom.functions.numbers import sum_money
from starloom.functions.text import normalized
from starloom.model import BLANK_ID, CUSTOMER, DIMENSIONS, FACT_SALES, Dimension
from starloom.operators.facts import with_sale_date
from starloom.operators.joins import lookup, union_all
from starloom.scratch import stage
from starloom.session import run_concurrently
from starloom.sinks.star import Star
from starloom.sinks.tables import write_table
from starloom.sources.messages import decode_sales


def add_inferred_members(
    fact: DataFrame, dimensions: Mapping[Dimension, DataFrame], target: Star
) -> DataFrame:
    """Write the dimensions with a placeholder for each orphaned foreign key, and return those keys.

    A placeholder has null attributes and the creation time of its first sale. ``target`` may be the
    star schema that the inputs were read from.
    """
    missing_members = stage(find_missing_members(fact, dimensions))

    def overwrite_dimension(dimension: Dimension, existing_df: DataFrame) -> None:
        placeholders = missing_members.where(col("dim_name") == dimension.name).select(
            col("member_id").alias(dimension.id_column),
            "created_at",
            lit(True).alias("is_placeholder"),
        )
        target.dimensions[dimension].replace(union_all([existing_df, placeholders]))

    run_concurrently(
        target.spark,
        (partial(overwrite_dimension, *pair) for pair in dimensions.items()),
    )
    return missing_members


def merge_duplicate_customers(
    customers: DataFrame, fact: DataFrame, target: Star
) -> DataFrame:
    """Deduplicate customers by email, reassign sales to the lowest ID, and return the removed IDs.

    The fact table is written first, so readers never see a sale that references a deleted customer.
    """
    emails = customers.select(
        "customer_id", normalized("email").alias("email_key")
    ).where((col("customer_id") != BLANK_ID) & (col("email_key") != ""))
    survivors = (
        emails.groupBy("email_key")
        .agg(F.min("customer_id").alias("survivor_id"), count("*").alias("ids"))
        .where(col("ids") > 1)
    )
    duplicates = stage(
        lookup(emails, survivors, "email_key", "inner")
        .where(col("customer_id") != col("survivor_id"))
        .select("customer_id", "survivor_id", "email_key")
    )
    joined_df = lookup(fact, duplicates.drop("email_key"), "customer_id")
    target.fact.replace(
        joined_df.withColumn("customer_id", coalesce("survivor_id", "customer_id"))
    )
    target.dimensions[CUSTOMER].replace(
        customers.join(duplicates, "customer_id", "left_anti")
    )

    totals = fact.groupBy("customer_id").agg(
        count("*").alias("sales_moved"), sum_money("total_price").alias("revenue_moved")
    )
    return duplicates.join(totals, "customer_id", "left").fillna(
        0, ["sales_moved", "revenue_moved"]
    )


def repair_message_ids(
    messages: DataFrame, registry: DataFrame, output_path: str
) -> DataFrame:
    """Write the decoded messages with IDs corrected from the registry, and return the changes."""
    sales = stage(decode_sales(messages))
    expected_ids = registry.withColumnRenamed("member_id", "right_id")
    sent_ids = extract_member_keys(sales).withColumnRenamed("member_id", "sent_id")
    repairs = write_table(
        lookup(sent_ids, expected_ids, ["dim_name", "natural_key"], "inner")
        .where(~equal_null("sent_id", "right_id"))
        .select("msg_offset", "dim_name", "natural_key", "sent_id", "right_id"),
        f"{output_path}/repairs",
    )
    dim_names = [dimension.name for dimension in DIMENSIONS]
    repairs_by_message = (
        repairs.groupBy("msg_offset").pivot("dim_name", dim_names).max("right_id")
    )
    repaired_df = sales.join(repairs_by_message, "msg_offset", "left").withColumns(
        {dim.id_column: coalesce(dim.name, dim.id_column) for dim in DIMENSIONS}
    )
    write_table(repaired_df.drop(*dim_names), f"{output_path}/sales")
    return repairs


def rewrite_fact_by_month(
    fact: DataFrame, dates: DataFrame, output_path: str
) -> DataFrame:
    """Write the fact table partitioned by sale month and return a manifest of the data read back.

    Raises ``ValueError`` if the copy's row count or revenue does not match the source.
    """
    fact_with_month = with_sale_date(fact, dates).select(
        *FACT_SALES.column_names, trunc("sale_date", "month").alias("month_start")
    )
    # Rebalancing compacts each month into a few files, but splits any month too large for one task.
    written_df = write_table(
        fact_with_month.hint("rebalance", "month_start"), output_path, ["month_start"]
    )
    manifest = stage(
        written_df.groupBy("month_start").agg(
            count("*").alias("sales"),
            F.min("sale_id").alias("first_sale_id"),
            F.max("sale_id").alias("last_sale_id"),
            sum_money("total_price").alias("revenue"),
        )
    )
    expected = fact.agg(count("*"), sum_money("total_price")).first()
    actual = manifest.agg(
        coalesce(F.sum("sales"), lit(0)), sum_money("revenue")
    ).first()
    if tuple(actual) != tuple(expected):
        raise ValueError(
            f"the copy has sales and revenue {tuple(actual)}, not {tuple(expected)}"
        )
    return manifest
