"""Test that streaming results cover the full topic across micro-batches, restarts and retries."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from starloom.model import CUSTOMER, PRODUCT
from starloom.operators.joins import prune_to_batch_keys
from starloom.operators.planning import fits_broadcast
from starloom.queries import streams
from starloom.queries.shared_sql import DECODED_CTES, normalized
from starloom.sinks.tables import Table
from starloom.sources.tables import InputTables
from starloom.sources.topic import FolderTopic
from starloom.streaming import events, totals
from starloom.streaming.runner import StreamRun, enforce_offset_order
from tests.support import (
    START_TIME,
    make_message,
    messages,
    settings,
    fetch_sql_rows,
    values,
)


class FailBeforeCommit(StreamRun):
    """Stream runner that fails after writing a batch but before committing it, forcing a retry."""

    def for_each_batch(self, stream_df, handler) -> None:
        def handle_and_fail(batch_df: DataFrame, load_id: str) -> None:
            handler(batch_df, load_id)
            raise InterruptedError("stopped for the test")

        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            super().for_each_batch(stream_df, handle_and_fail)


def adapt_topic_job(job):
    return lambda inputs, topic, target, run: job(topic, target, run)


def country_revenue(inputs, topic, target, run):
    dimensions = map(inputs.dimension, (CUSTOMER, PRODUCT))
    return totals.country_revenue(topic, *dimensions, target, run)


def price_changes(inputs, topic, target, run):
    return events.track_prices(topic, inputs.dimension(PRODUCT), target, run)


def run_batches(spark, tmp_path, job, *batches: list) -> list[list]:
    """Run the job once per batch of messages and return the output table's rows after each run."""
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    results = []
    for batch_id, batch in enumerate(batches):
        topic.publish(messages(spark, *batch), str(batch_id))
        result_df = job(topic, f"{tmp_path}/target", StreamRun(f"{tmp_path}/progress"))
        results.append(values(result_df))
    return results


def test_late_sale_merges_two_sessions(spark, tmp_path):
    sale = {"customer_id": 1, "sale_total_price": 1}
    first = [make_message(1, sale, 0), make_message(2, sale, 60)]
    late = [make_message(3, sale, 30)]
    before, after = run_batches(spark, tmp_path, totals.customer_visits, first, late)
    assert len(before) == 2
    assert after == [(1, START_TIME, START_TIME + timedelta(hours=1), 3, 3)]


def test_hourly_window_accepts_late_data_until_watermark_passes(
    spark, at_scale, tmp_path
):
    toy = {"product_category": " Toy"}
    before_close, after_close, after_late_data = run_batches(
        spark,
        tmp_path,
        totals.closed_hours,
        [
            make_message(1, toy, 10),
            make_message(2, toy, 170),
            make_message(3, "unreadable", 900),
        ],
        [make_message(4, toy, 55), make_message(5, toy, 181)],
        [make_message(6, toy, 20)],
    )
    assert before_close == []
    assert after_close == after_late_data == [(datetime(2024, 1, 1), "toy", 2)]
    assert spark.read.format("statestore").load(f"{tmp_path}/progress").count() == 2


def test_hourly_window_before_unix_epoch_is_closed(spark, tmp_path):
    pre_epoch_hour = datetime(1969, 12, 31, 23)
    batch = [(1, pre_epoch_hour, "k", "{}"), make_message(2, {})]
    assert run_batches(spark, tmp_path, totals.closed_hours, batch) == [
        [(pre_epoch_hour, "", 1)]
    ]


@pytest.mark.parametrize("kind", ["archive", "folder"])
def test_backlog_is_delivered_exactly_once_in_bounded_offset_ordered_batches(
    spark, at_scale, awkward_dir, tmp_path, kind
):
    inputs = InputTables(spark, awkward_dir)
    run = StreamRun(f"{tmp_path}/progress")
    batches = []
    topic = inputs.topic()
    if kind == "folder":
        topic = FolderTopic(spark, f"{tmp_path}/topic")
        topic.publish(inputs.messages(), "all")
    for _ in range(2):
        run.for_each_batch(
            topic.stream_in_order(run.checkpoint),
            lambda batch_df, _: batches.append(values(batch_df, "msg_offset")),
        )
    assert len(batches) > 1
    assert sum(batches, []) == values(inputs.messages(), "msg_offset")


def test_out_of_order_batch_raises(spark, tmp_path):
    handler = enforce_offset_order(
        FolderTopic(spark, str(tmp_path)), lambda df, load_id: None
    )
    handler(messages(spark, make_message(5, {})), "later")
    with pytest.raises(ValueError, match="offset 4 was delivered after offset 5"):
        handler(messages(spark, make_message(4, {})), "earlier")


def test_large_dimension_is_broadcastable_after_pruning_to_batch_keys(spark):
    customers = spark.range(100_000).toDF("customer_id")
    batch = spark.range(9).toDF("customer_id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20000"}):
        pruned_df = prune_to_batch_keys(customers, batch, ["customer_id"])
        assert fits_broadcast(pruned_df) and values(pruned_df) == values(batch)


# On-time and total message counts per closed hourly window and category.
CLOSED_HOURS_SQL = f"""
WITH {DECODED_CTES}, timed AS (
    SELECT date_trunc('hour', sent_at) AS hour, {normalized("product_category")} AS name,
           sent_at + INTERVAL 2 HOURS > max(sent_at) OVER (ORDER BY msg_offset) AS in_time,
           hour + INTERVAL 3 HOURS <= max(sent_at) OVER () AS is_closed
    FROM decoded
)
SELECT hour, name, count(*) FILTER (in_time), count(*) FROM timed WHERE is_closed GROUP BY ALL"""


def test_closed_hours_counts_all_messages_in_single_batch(spark, tables_dir):
    expected = [
        (*key, total) for *key, _, total in fetch_sql_rows(CLOSED_HOURS_SQL, tables_dir)
    ]
    assert values(streams.stream_closed_hours(spark, tables_dir)) == sorted(expected)


def test_closed_hours_drops_only_late_messages_across_batches(
    spark, at_scale, tables_dir
):
    actual = {
        row[:2]: row[2]
        for row in values(streams.stream_closed_hours(spark, tables_dir))
    }
    for hour, category, on_time, total in fetch_sql_rows(CLOSED_HOURS_SQL, tables_dir):
        assert on_time <= actual.pop((hour, category), 0) <= total
    assert not actual
