"""Streaming queries. Each processes all available topic messages and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.model import CUSTOMER, PRODUCT
from starloom.scratch import new_output_path
from starloom.sources.tables import InputTables
from starloom.sources.topic import MessageSource
from starloom.streaming import events, totals
from starloom.streaming.runner import StreamRun


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each parseable message into the schema's 50 typed fields."""
    return events.store_decoded(*_prepare_stream(spark, data_dir, "decoded")).drop(
        "sent_at"
    )


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages and fields that fail decoding, with the reason for each."""
    dead_letters_df = events.store_dead_letters(
        *_prepare_stream(spark, data_dir, "dead-letters")
    )
    return dead_letters_df.drop("sent_at", "msg_value")


def stream_drop_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages resent by producer retries."""
    return events.store_without_retries(*_prepare_stream(spark, data_dir, "retries"))


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event for each message that changes a product's price."""
    topic, output_path, run = _prepare_stream(spark, data_dir, "prices")
    products_df = InputTables(spark, data_dir).dimension(PRODUCT)
    return events.track_prices(topic, products_df, output_path, run)


def stream_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, unparseable messages, bytes and distinct keys per hour."""
    return totals.hourly_message_counts(
        *_prepare_stream(spark, data_dir, "message-counts")
    )


def stream_daily_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, units and revenue by store and sale date."""
    return totals.daily_store_revenue(
        *_prepare_stream(spark, data_dir, "store-revenue")
    )


def stream_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by customer country and product category from the stored dimensions."""
    topic, output_path, run = _prepare_stream(spark, data_dir, "country-revenue")
    customers_df, products_df = map(
        InputTables(spark, data_dir).dimension, (CUSTOMER, PRODUCT)
    )
    return totals.country_revenue(topic, customers_df, products_df, output_path, run)


def stream_customer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's sales into visits using a 30-minute inactivity gap."""
    return totals.customer_visits(*_prepare_stream(spark, data_dir, "visits"))


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per category in hourly windows finalized by a two-hour watermark."""
    return totals.closed_hours(*_prepare_stream(spark, data_dir, "closed-hours"))


def _prepare_stream(
    spark: SparkSession, data_dir: str, job_name: str
) -> tuple[MessageSource, str, StreamRun]:
    """Return the topic, a new output path, and a run with a fresh checkpoint location."""
    work_dir = new_output_path(spark, job_name)
    return (
        InputTables(spark, data_dir).topic(),
        f"{work_dir}/result",
        StreamRun(f"{work_dir}/progress"),
    )
