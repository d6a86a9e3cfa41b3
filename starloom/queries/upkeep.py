"""Repair, history, summary and export jobs. Each writes to a new directory, never to its input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.model import CUSTOMER
from starloom.operators.history import build_member_versions, prices_as_of_sale
from starloom.operators.ordering import split_into_ranges
from starloom.plans import maintain
from starloom.plans.export import export_csv, denormalize_sales
from starloom.plans.summary import MonthlySummary
from starloom.scratch import new_output_path
from starloom.sinks.star import Star
from starloom.sinks.tables import write_table
from starloom.sources.messages import decode_sales
from starloom.sources.tables import InputTables


def add_missing_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an inferred dimension member for each orphaned foreign key and list the new members."""
    inputs = InputTables(spark, data_dir)
    target = Star(spark, new_output_path(spark, "placeholders")).create()
    return maintain.add_inferred_members(inputs.fact(), inputs.dimensions(), target)


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customers by email and return the retired IDs."""
    inputs = InputTables(spark, data_dir)
    target = Star(spark, new_output_path(spark, "merge")).create()
    return maintain.merge_duplicate_customers(
        inputs.dimension(CUSTOMER), inputs.fact(), target
    )


def repair_message_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the IDs in topic messages using the key registry and return the corrections."""
    inputs = InputTables(spark, data_dir)
    output_path = new_output_path(spark, "repair")
    return maintain.repair_message_ids(
        inputs.messages(), inputs.key_registry(), output_path
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer history from topic messages."""
    sales = decode_sales(
        InputTables(spark, data_dir).messages(), CUSTOMER.message_fields
    )
    return write_table(
        build_member_versions(sales, CUSTOMER), new_output_path(spark, "history")
    )


def product_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale on the topic with the product price known as of its sale date."""
    fields = ["product_id", "product_price", "sale_date_sql"]
    return prices_as_of_sale(
        decode_sales(InputTables(spark, data_dir).messages(), fields)
    )


def export_flat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as denormalized CSV records and read them back."""
    inputs = InputTables(spark, data_dir)
    records = denormalize_sales(inputs.fact(), inputs.dimensions(), inputs.dates())
    return export_csv(records, new_output_path(spark, "export"))


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly summary per store, applying the fact table in three incremental batches."""
    inputs = InputTables(spark, data_dir)
    summary = MonthlySummary(spark, new_output_path(spark, "summary"))
    for batch_no, batch in enumerate(
        split_into_ranges(inputs.fact(), "sale_id", 3), start=1
    ):
        summary.apply(batch, inputs.dates(), f"sales-{batch_no}")
    return summary.read()


def rewrite_fact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the fact table by sale month and return the manifest of the verified copy."""
    inputs = InputTables(spark, data_dir)
    output_path = new_output_path(spark, "months")
    return maintain.rewrite_fact_by_month(inputs.fact(), inputs.dates(), output_path)
