"""Append-only streaming jobs that emit a row for each qualifying message.

Detecting price changes and retries depends on the full message history. Those jobs persist their
state in a table so that it survives restarts.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from starloom.audits.messages import dead_letters
from starloom.functions.text import fingerprint
from starloom.model import TOPIC_SCHEMA
from starloom.operators.dimensions import latest_per_key
from starloom.operators.history import price_changes, extract_price_quotes
from starloom.operators.joins import unseen, prune_to_batch_range
from starloom.scratch import stage
from starloom.sinks.tables import MANY_LOADS, MergeTable, Table
from starloom.sources.messages import decode_sales
from starloom.sources.topic import FolderTopic, MessageSource, Topic
from starloom.streaming.runner import StreamRun, enforce_offset_order


def store_decoded(topic: MessageSource, target: str, run: StreamRun) -> DataFrame:
    """Append the typed fields of every parseable message to a table and return the table."""
    return run.append_to(decode_sales(topic.stream()), target)


def store_dead_letters(topic: MessageSource, target: str, run: StreamRun) -> DataFrame:
    """Append raw invalid messages and their failure reasons to a table and return the table."""
    return run.append_to(dead_letters(topic.stream()), target)


def track_prices(
    topic: MessageSource, products: DataFrame, target: str, run: StreamRun
) -> DataFrame:
    """Append an event for each message that changes a product's price, and return all events.

    The first run seeds the current prices from the stored ``products``.
    """
    spark = topic.spark
    changes = Table(spark, f"{target}/changes").create(
        StructType.fromDDL(
            "msg_offset bigint, product_id bigint, sent_at timestamp_ntz, "
            "old_price decimal(10,2), new_price decimal(10,2)"
        )
    )
    latest_per_product = partial(latest_per_key, keys=["product_id"])
    current_prices = MergeTable(
        spark, f"{target}/prices", partial(latest_per_product, order_by=["revision"])
    )
    if not current_prices.loads():
        current_prices.replace(
            products.select("product_id", "price").where(col("price") > 0)
        )

    def process_batch(quotes: DataFrame, load: str) -> None:
        # Write the events first: until they are committed, a retry needs the previous prices.
        if not changes.holds(load):
            changes.append(price_changes(quotes, current_prices.read()), load)
        current_prices.merge(latest_per_product(quotes, order_by=["msg_offset"]), load)

    sales = decode_sales(
        topic.stream_in_order(run.checkpoint), ["product_id", "product_price"]
    )
    run.for_each_batch(
        extract_price_quotes(sales), enforce_offset_order(topic, process_batch)
    )
    return changes.read()


def deduplicate_retries(
    topic: MessageSource, output_topic: Topic, state_path: str, run: StreamRun
) -> None:
    """Deduplicate messages by timestamp, key and value, publishing the first occurrence of each.

    ``dropDuplicates`` would keep an arbitrary duplicate. Here only fingerprints are shuffled and
    stored, and each batch is compared only with those in its own ``sent_at`` range.
    """
    dedup_keys = ["sent_at", "fingerprint"]
    seen = Table(topic.spark, state_path)
    seen.create(StructType.fromDDL("sent_at timestamp_ntz, fingerprint binary"))

    def process_batch(batch: DataFrame, load: str) -> None:
        seen.compact(beyond=MANY_LOADS, sort_by="sent_at")
        min_offsets = batch.groupBy(*dedup_keys).agg(
            F.min("msg_offset").alias("msg_offset")
        )
        first_occurrences = stage(
            unseen(
                min_offsets,
                prune_to_batch_range(seen.read(), batch, "sent_at"),
                dedup_keys,
            )
        )
        # Retries are rare, so their offsets can often be broadcast to avoid shuffling payloads.
        retries = stage(
            batch.select("msg_offset").join(
                first_occurrences, "msg_offset", "left_anti"
            )
        )
        output_topic.publish(
            batch.join(retries, "msg_offset", "left_anti").drop("fingerprint"), load
        )
        seen.append(first_occurrences, load)

    messages = topic.stream_in_order(run.checkpoint)
    content_hash = fingerprint("msg_key", "msg_value")
    run.for_each_batch(
        messages.withColumn("fingerprint", content_hash),
        enforce_offset_order(topic, process_batch),
    )


def store_without_retries(
    topic: MessageSource, target: str, run: StreamRun
) -> DataFrame:
    """Run ``deduplicate_retries`` into a folder topic under ``target`` and return its messages."""
    output_topic = FolderTopic(topic.spark, f"{target}/topic")
    deduplicate_retries(topic, output_topic, f"{target}/seen", run)
    return output_topic.read().select(TOPIC_SCHEMA.names)
