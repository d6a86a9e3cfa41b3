"""Merge partial aggregates for incrementally updated tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod

from starloom.functions.dates import epoch_micros
from starloom.functions.numbers import sum_money


def add_up(partial_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum each non-key column, preserving its data type."""
    measures = (field for field in partial_totals.schema if field.name not in keys)
    return partial_totals.groupBy(*keys).agg(
        *(
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in measures
        )
    )


def sessionize_sales(sales: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize ``customer_id``, ``sent_at`` and ``revenue`` rows into visits, split by ``gap``.

    Sales in the same time bucket of length ``gap`` always share a visit and are pre-aggregated.
    The window therefore sees one row per bucket, regardless of how many sales a customer has.
    """
    micros = epoch_micros("sent_at")
    time_bucket = micros - pmod(micros, lit(gap // timedelta(microseconds=1)))
    partial_visits = sales.groupBy("customer_id", time_bucket.alias("slot")).agg(
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
        count("*").alias("sales"),
        sum_money("revenue").alias("revenue"),
    )
    return join_visits(partial_visits, gap)


def join_visits(parts: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each customer's partial visits that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy("customer_id").orderBy("first_sent_at")
    previous_end = F.max("last_sent_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        parts.withColumn(
            "after_silence", col("first_sent_at") > previous_end + lit(gap)
        )
        .withColumn("visit", count_if("after_silence").over(window))
        .groupBy("customer_id", "visit")
        .agg(
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_sent_at").alias("last_sent_at"),
            F.sum("sales").alias("sales"),
            sum_money("revenue").alias("revenue"),
        )
        .drop("visit")
    )
