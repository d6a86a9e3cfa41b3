"""Streaming aggregations over the sales topic.

Most must include arbitrarily late messages, so their state is as large as their result. They use
the result table as state: each micro-batch is aggregated separately and merged into it.
Each function returns the contents of its table at the end of the run.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    octet_length,
    timestamp_micros,
    unix_micros,
    window,
)
from pyspark.sql.types import StructType

from starloom.functions.dates import (
    epoch_micros,
    from_epoch_micros,
    hour_start,
    parse_iso_date,
)
from starloom.functions.numbers import round_half_up, sum_money, sum_or_zero
from starloom.functions.text import normalized
from starloom.model import SALE_TOTAL
from starloom.operators.facts import is_known_customer
from starloom.operators.joins import (
    lookup_all,
    prune_to_batch_keys,
    union_all,
    unseen,
    prune_to_batch_range,
)
from starloom.operators.totals import add_up, join_visits, sessionize_sales
from starloom.scratch import stage
from starloom.sinks.tables import MANY_LOADS, MergeTable, Table
from starloom.sources.messages import decode_sales, with_string_fields
from starloom.sources.topic import MessageSource
from starloom.streaming.runner import StreamRun

SESSION_GAP = timedelta(minutes=30)

# Spark's watermark starts at 1970 and drops older rows, so shift event time forward by this much.
EVENT_TIME_SHIFT = timedelta(days=1_000_000) // timedelta(microseconds=1)


def daily_store_revenue(topic: MessageSource, target: str, run: StreamRun) -> DataFrame:
    """Aggregate sales, units and revenue by store and date. Late sales update their sale date."""
    keys = ["sale_date", "store_id"]
    schema_ddl = "sale_date date, store_id bigint, sales bigint, units bigint, revenue decimal(22,2)"
    table = _create_totals_table(topic.spark, target, schema_ddl, keys)
    fields = ["store_id", "sale_date_sql", "sale_quantity", "sale_total_price"]
    sales = (
        decode_sales(topic.stream(), fields)
        .withColumn("sale_date", parse_iso_date("sale_date_sql"))
        .select(*keys, "sale_quantity", _revenue())
        .dropna(subset=keys)
    )

    def merge_batch(batch: DataFrame, load: str) -> None:
        units = sum_or_zero("sale_quantity").alias("units")
        table.merge(batch.groupBy(*keys).agg(units, *_sales_and_revenue_aggs()), load)

    run.for_each_batch(sales, merge_batch)
    return table.read()


def country_revenue(
    topic: MessageSource,
    customers: DataFrame,
    products: DataFrame,
    target: str,
    run: StreamRun,
) -> DataFrame:
    """Aggregate sales and revenue by customer country and product category (null if unmatched)."""
    keys = ["country", "category"]
    schema_ddl = "country string, category string, sales bigint, revenue decimal(22,2)"
    table = _create_totals_table(topic.spark, target, schema_ddl, keys)
    join_keys = ["customer_id", "product_id"]
    sales = decode_sales(topic.stream(), [*join_keys, "sale_total_price"]).dropna(
        how="all", subset=join_keys
    )
    lookups = [
        (
            customers.select("customer_id", normalized("country").alias("country")),
            "customer_id",
        ),
        (
            products.select("product_id", normalized("category").alias("category")),
            "product_id",
        ),
    ]

    def merge_batch(batch: DataFrame, load: str) -> None:
        pruned_lookups = [
            (prune_to_batch_keys(df, batch, [key]), key) for df, key in lookups
        ]
        table.merge(
            lookup_all(batch, pruned_lookups)
            .groupBy(*keys)
            .agg(*_sales_and_revenue_aggs()),
            load,
        )

    run.for_each_batch(sales.select(*join_keys, _revenue()), merge_batch)
    return table.read()


def hourly_message_counts(
    topic: MessageSource, target: str, run: StreamRun
) -> DataFrame:
    """Count messages, unparseable messages, bytes and exact distinct keys per ``sent_at`` hour.

    A state table tracks the keys seen in each hour, so a key is counted only on first occurrence.
    """
    spark = topic.spark
    counts = _create_totals_table(
        spark,
        f"{target}/counts",
        "hour_start timestamp_ntz, messages bigint, unreadable bigint, value_bytes bigint, "
        "distinct_keys bigint",
        ["hour_start"],
    )
    seen = Table(spark, f"{target}/keys")
    seen.create(StructType.fromDDL("hour_start timestamp_ntz, msg_key string"))
    message_metrics = with_string_fields(topic.stream(), []).select(
        hour_start(col("sent_at")).alias("hour_start"),
        "msg_key",
        col("body").isNull().alias("is_unreadable"),
        octet_length("msg_value").alias("value_bytes"),
    )

    def merge_batch(batch: DataFrame, load: str) -> None:
        seen.compact(beyond=MANY_LOADS, sort_by="hour_start")
        dedup_keys = ["hour_start", "msg_key"]
        existing_keys = prune_to_batch_range(seen.read(), batch, "hour_start")
        new_keys = stage(
            unseen(
                batch.select(dedup_keys).dropna().distinct(), existing_keys, dedup_keys
            )
        )
        volume = batch.groupBy("hour_start").agg(
            count("*").alias("messages"),
            count_if("is_unreadable").alias("unreadable"),
            sum_or_zero("value_bytes").alias("value_bytes"),
        )
        new_key_counts = new_keys.groupBy("hour_start").agg(
            count("*").alias("distinct_keys")
        )
        # Write the keys last: until the counts are committed, a retry must treat the keys as new.
        counts.merge(
            add_up(union_all([volume, new_key_counts]).fillna(0), ["hour_start"]), load
        )
        seen.append(new_keys, load)

    run.for_each_batch(message_metrics, merge_batch)
    return counts.read()


def customer_visits(
    topic: MessageSource, target: str, run: StreamRun, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize the sales of each identified customer. A late sale can merge two sessions."""
    table = MergeTable(topic.spark, target, partial(join_visits, gap=gap))
    table.create(
        StructType.fromDDL(
            "customer_id bigint, first_sent_at timestamp_ntz, last_sent_at timestamp_ntz, "
            "sales bigint, revenue decimal(22,2)"
        )
    )
    sales = decode_sales(topic.stream(), ["customer_id", "sale_total_price"])
    run.for_each_batch(
        sales.where(is_known_customer()).select("customer_id", "sent_at", _revenue()),
        lambda batch, load: table.merge(sessionize_sales(batch, gap), load),
    )
    return table.read()


def closed_hours(
    topic: MessageSource, target: str, run: StreamRun, wait: str = "2 hours"
) -> DataFrame:
    """Count sales per product category and ``sent_at`` hour, with a watermark delay of ``wait``.

    Once the watermark passes a window, it is appended and evicted from state; late data is dropped.
    """
    sales = decode_sales(
        topic.stream_in_order(run.checkpoint), ["product_category"]
    ).select(
        timestamp_micros(epoch_micros("sent_at") + EVENT_TIME_SHIFT).alias(
            "event_time"
        ),
        normalized("product_category").alias("category"),
    )
    hourly_sales = (
        sales.withWatermark("event_time", wait)
        .groupBy(window("event_time", "1 hour"), "category")
        .agg(count("*").alias("sales"))
    )
    window_start = from_epoch_micros(
        unix_micros("window.start") - EVENT_TIME_SHIFT
    ).alias("hour_start")
    return run.append_to(hourly_sales.select(window_start, "category", "sales"), target)


def _create_totals_table(
    spark: SparkSession, path: str, schema_ddl: str, keys: Sequence[str]
) -> MergeTable:
    return MergeTable(spark, path, partial(add_up, keys=keys)).create(
        StructType.fromDDL(schema_ddl)
    )


def _revenue() -> Column:
    return round_half_up(col("sale_total_price"), SALE_TOTAL).alias("revenue")


def _sales_and_revenue_aggs() -> list[Column]:
    return [count("*").alias("sales"), sum_money("revenue").alias("revenue")]
