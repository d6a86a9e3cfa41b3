"""Tests for job parallelism and the number of shuffles, writes and rescans."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from unittest import mock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, length, sha2, unhex

from starloom.learning import linkage
from starloom.model import (
    CUSTOMER,
    DIMENSIONS,
    ID_COLUMNS,
    KEY_FIELDS,
    REGISTRY_SCHEMA,
    STORE,
)
from starloom.operators import keys, ordering, outline
from starloom.operators.cleanse import OnBadMeasure
from starloom.operators.ordering import number_by_arrival_order
from starloom.operators.planning import BATCH_BYTES_SETTING
from starloom.plans.export import denormalize_sales
from starloom.plans.load import FileLoader
from starloom.plans.prepare import enrich_sales
from starloom.plans.publish import Publisher
from starloom.sinks.star import Star
from starloom.sources.tables import InputTables
from starloom.sources.topic import ArchivedTopic, FolderTopic, PartitionedFolderTopic
from starloom.streaming.publishing import watch_raw_table
from starloom.streaming.runner import StreamRun
from tests.support import START_TIME, make_df, raw_sales, settings, values


@dataclass
class WriteRecorder:
    """Column names of each shuffle and output table, recorded from a job's writes."""

    shuffled: list[set[str]] = field(default_factory=list)
    written: list[set[str]] = field(default_factory=list)


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    utils = df.sparkSession._jvm.PythonSQLUtils
    plan = utils.explainString(df._jdf.queryExecution(), "formatted")
    inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@contextmanager
def traffic() -> Iterator[WriteRecorder]:
    recorder = WriteRecorder()
    write_parquet = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        recorder.shuffled += get_shuffle_columns(writer._df)
        recorder.written.append(set(writer._df.columns))
        write_parquet(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_write):
        yield recorder


def test_publish_shuffles_and_writes_each_sale_once(spark, tmp_path):
    raw = raw_sales(
        spark, *({"supplier_email": f"{n % 5}@x.example"} for n in range(40))
    )
    topic = PartitionedFolderTopic(spark, f"{tmp_path}/topic", partitions=2)
    with settings(spark, {BATCH_BYTES_SETTING: "5000"}), traffic() as recorder:
        Publisher(spark, topic, f"{tmp_path}/state").publish(raw)
    assert (
        sum(
            bool({"msg_value", "store_phone", "_texts"} & columns)
            for columns in recorder.shuffled
        )
        == 1
    )
    assert sum("msg_value" in columns for columns in recorder.written) == 1
    published = values(topic.read(), "row_no", "partition_no", "partition_offset")
    partitions = [partition for _, partition, _ in published]
    assert published == [
        (n + 1, partitions[n], partitions[:n].count(partitions[n])) for n in range(40)
    ]


def test_arrival_numbering_handles_gaps_block_boundaries_and_duplicates(spark):
    sparse_row_nos = [-(2**63), -65, -1, 0, 1, 62, 63, 64, 1000, 2**63 - 1]
    for row_nos in (sparse_row_nos, sorted([*sparse_row_nos, 63])):
        rows = [(name, row_no) for name in "ab" for row_no in row_nos]
        numbered = number_by_arrival_order(
            make_df(spark, rows[::-1], "file_name string, row_no bigint")
        )
        assert values(numbered, "file_name", "row_no", "seq") == [
            (*row, n) for n, row in enumerate(rows, start=1)
        ]


def test_sales_are_packed_losslessly_for_shuffle(spark, at_scale, tmp_path):
    # Synthetic data: the packed format's control characters, and invalid UTF-8 bytes.
    hex_values = [None, "", "1E", "1F", "611F62", "FF61", "20C3A920"]
    raw = raw_sales(spark, *({"store_phone": hex_value} for hex_value in hex_values))
    raw = raw.withColumn("store_phone", unhex("store_phone").cast("string"))
    with traffic() as recorder:
        sales = enrich_sales(raw, str(tmp_path))
    assert not any("store_phone" in columns for columns in recorder.shuffled)
    assert sum("_texts" in columns for columns in recorder.shuffled) == 1
    assert values(sales.select("row_no", F.hex("store_phone"))) == list(
        enumerate(hex_values, start=1)
    )


def test_keys_with_hash_collisions_get_distinct_ids(spark, monkeypatch):
    monkeypatch.setattr(keys, "_key_hash", length)
    raw = raw_sales(
        spark, *({"customer_email": email} for email in ("a", "b", "", "A"))
    )
    sales = keys.attach_ids(raw, keys.issue_ids(raw))
    assert values(sales, "row_no", "customer_id") == [(1, 1), (2, 2), (3, 0), (4, 1)]


@contextmanager
def moving_only_winners(spark) -> Iterator[DataFrame]:
    """Yield three sales for each of 2,000 customers and assert only the latest is shuffled."""
    sales = (
        {"customer_email": f"{n % 2000}", "customer_age": f"{n}"} for n in range(6000)
    )
    join_input_counts = []

    def record_join(raw: DataFrame, selected_df: DataFrame) -> DataFrame:
        join_input_counts.append(raw.count())
        return keys.join_by_arrival(raw, selected_df)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8000"}):
        with mock.patch.object(outline, "join_by_arrival", record_join):
            yield raw_sales(spark, *sales)
    assert join_input_counts == [2000]


def assert_latest_sales_applied(customers: DataFrame) -> None:
    assert values(customers, "customer_id", "age") == [
        (n + 1, n + 4000) for n in range(2000)
    ]


def test_dimension_build_shuffles_only_latest_sales(spark):
    with moving_only_winners(spark) as raw:
        star_rows = outline.NarrowSales(
            raw, OnBadMeasure.CUT_FILE, limits=False
        ).star_rows(keys.issue_ids)
    assert_latest_sales_applied(star_rows.members(CUSTOMER))


def test_backfill_shuffles_only_latest_sales(spark, tmp_path):
    star = Star(spark, str(tmp_path))
    with moving_only_winners(spark) as raw:
        FileLoader(star, START_TIME).backfill(raw)
    assert_latest_sales_applied(star.dimensions[CUSTOMER].read())
    assert values(star.fact.read(), "sale_id") == list(range(1, 6001))


def test_incremental_load_shuffles_only_latest_sales(spark, tmp_path):
    star = Star(spark, str(tmp_path))
    with moving_only_winners(spark) as raw:
        FileLoader(star, START_TIME).append(raw)
    assert_latest_sales_applied(star.dimensions[CUSTOMER].read())
    assert values(star.fact.read(), "sale_id") == list(range(1, 6001))


def make_sale_with_key(key: str, **fields: str | int) -> dict:
    """Build a sale whose five natural keys are all derived from ``key``."""
    return {**dict.fromkeys(KEY_FIELDS, key), **fields}


@contextmanager
def moving_keys_once(spark, whole_sales: int) -> Iterator[None]:
    """Assert only ``whole_sales`` full rows are shuffled, even when no table can be broadcast."""
    join_input_counts = []

    def record_join(raw: DataFrame, selected_df: DataFrame) -> DataFrame:
        join_input_counts.append(raw.count())
        return keys.join_by_arrival(raw, selected_df)

    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "200"}
    ), traffic() as recorder:
        with mock.patch.object(outline, "join_by_arrival", record_join):
            yield
    for key in map(keys.key_column, DIMENSIONS):
        key_shuffles = [
            columns - {"_salt"}
            for columns in recorder.shuffled
            if {"sale_id", key} <= columns
        ]
        assert key_shuffles == [{"sale_id", key}]
    assert (
        sum(
            {"sale_id", "refusals", "sale_quantity"} <= columns
            for columns in recorder.shuffled
        )
        == 1
    )
    assert join_input_counts == [whole_sales]


def test_backfill_of_five_large_dimensions_shuffles_each_key_once(spark, tmp_path):
    sales = (
        make_sale_with_key(f"{n % 70}", sale_quantity=f"{n}", store_phone=f"{n}")
        | {"file_name": f"{n // 80}.csv", "row_no": n % 80}
        for n in range(210)
    )
    star = Star(spark, str(tmp_path))
    with moving_keys_once(spark, whole_sales=70):
        FileLoader(star, START_TIME).backfill(raw_sales(spark, *sales))
    facts = values(star.fact.read(), "sale_id", "quantity", *ID_COLUMNS)
    assert facts == [(n + 1, n, *[n % 70 + 1] * 5) for n in range(210)]
    stores = values(star.dimensions[STORE].read(), "store_id", "phone")
    assert stores == [(n + 1, f"{n + 140}") for n in range(70)]


def test_incremental_load_of_five_large_dimensions_shuffles_each_key_once(
    spark, tmp_path
):
    star = Star(spark, str(tmp_path))
    loader = FileLoader(star, START_TIME)
    loader.append(raw_sales(spark, make_sale_with_key("0", file_name="earlier.csv")))
    # Synthetic data: the last phone number exceeds the column's length limit.
    phones = [*map(str, range(209)), "9" * 21]
    sales = (
        make_sale_with_key(f"{n % 70}", store_phone=phone)
        for n, phone in enumerate(phones)
    )
    with moving_keys_once(spark, whole_sales=71):
        (load,) = loader.append(raw_sales(spark, *sales))
    facts = values(star.fact.read(load), "sale_id", *ID_COLUMNS)
    assert facts == [(n + 2, *[n % 70 + 1] * 5) for n in range(210)]
    stores = values(star.dimensions[STORE].read(), "store_id", "phone")
    assert stores == [*((n + 1, f"{n + 140}") for n in range(69)), (70, "139")]
    assert values(star.refused_rows.read(), "row_no", "dim_name") == [(210, "store")]


def test_incremental_load_aggregates_keys_once_and_joins_registry_once(spark, tmp_path):
    star = Star(spark, str(tmp_path))
    loader = FileLoader(star, START_TIME)
    loader.registry.replace(make_df(spark, [("customer", "0", 1)], REGISTRY_SCHEMA))
    sales = (make_sale_with_key(f"{n % 70}", customer_age=f"{n}") for n in range(210))
    aggregate_types = []
    write_parquet = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        if "Generate inline" in plan:
            aggregate_types.extend(
                re.findall(r"(\w+)Aggregate\(keys?=[^=]*dim_name.*\[partial_", plan)
            )
        write_parquet(writer, *args, **kwargs)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200"}):
        with mock.patch.object(
            DataFrameWriter, "parquet", record_write
        ), traffic() as recorder:
            loader.append(raw_sales(spark, *sales))
    assert aggregate_types == ["Hash"]
    # Four shuffles: the aggregation, both sides of the registry join, and ranking the new keys.
    assert (
        sum(
            bool({"natural_key", "_groupingexpression"} & columns)
            for columns in recorder.shuffled
        )
        == 4
    )
    customers = values(star.dimensions[CUSTOMER].read(), "customer_id", "age")
    assert customers == [(n + 1, n + 140) for n in range(70)]


@pytest.mark.parametrize("row_nos", [(-3, 0, 70), (-(2**63), 0, 2**63 - 1)])
def test_incremental_load_uses_latest_sale_for_keys_sharing_a_surrogate_id(
    spark, tmp_path, row_nos
):
    star = Star(spark, str(tmp_path))
    loader = FileLoader(star, START_TIME)
    loader.registry.replace(
        make_df(spark, [("customer", key, 5) for key in "ab"], REGISTRY_SCHEMA)
    )
    # Synthetic data: postal codes over the length limit, and a non-numeric quantity.
    long_postal_code = {"customer_postal_code": "9" * 21}
    invalid_quantity = {"sale_quantity": "n/a"}
    cases = [
        ("a", {}),
        ("", {}),
        ("c", invalid_quantity),
        ("b", {}),
        ("", {}),
        ("d", long_postal_code),
    ]
    cases += [("a", long_postal_code), ("b", invalid_quantity), ("e", {})]
    positions = [
        {"file_name": name, "row_no": row_no} for name in "xyz" for row_no in row_nos
    ]
    sales = [
        {"customer_email": email, "customer_age": f"{n}", **positions[n], **fields}
        for n, (email, fields) in enumerate(cases)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "60"}):
        loader.append(raw_sales(spark, *sales[::-1]))
    facts = values(star.fact.read(), "sale_id", "customer_id")
    assert facts == list(enumerate([5, 0, 5, 0, 9, 5], start=1))
    customers = values(star.dimensions[CUSTOMER].read(), "customer_id", "age")
    assert customers == [(0, 4), (5, 3), (9, None)]
    rejected = values(star.refused_rows.read(), "file_name", "row_no", "member_id")
    assert rejected == [("y", row_nos[2], 9), ("z", row_nos[0], 5)]


def test_sales_with_duplicate_row_numbers_keep_their_own_ids(spark, at_scale):
    sales = (
        make_sale_with_key(f"{n}", row_no=n // 2, sale_quantity=f"{n}")
        for n in range(20)
    )
    narrow_sales = outline.NarrowSales(
        raw_sales(spark, *sales), OnBadMeasure.CUT_FILE, limits=False
    )
    star_rows = narrow_sales.star_rows(keys.issue_ids)
    assigned_ids = {
        (name, int(key.split("|")[0])): member_id
        for name, key, member_id in values(star_rows.ids.keys)
    }
    assert values(star_rows.sales, "sale_quantity", *ID_COLUMNS) == [
        (n, *(assigned_ids[dimension.name, n] for dimension in DIMENSIONS))
        for n in range(20)
    ]


def test_block_summary_broadcast_above_threshold_is_limited_by_row_count(
    spark, monkeypatch
):
    monkeypatch.setattr(ordering, "BROADCAST_BLOCKS", 100)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200"}):
        assert ordering.can_broadcast_blocks(spark.range(100))
        assert not ordering.can_broadcast_blocks(spark.range(101))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not ordering.can_broadcast_blocks(spark.range(1))


def test_each_backlog_load_scans_only_its_own_rows(spark, tmp_path):
    input_dir, scanned = f"{tmp_path}/in box+1", []
    raw_sales(spark, *({"file_name": name} for name in "cabcab")).coalesce(
        1
    ).write.parquet(input_dir)

    def record_scan(raw: DataFrame, load: str) -> None:
        files = set(values(raw.select(input_file_name().alias("path")), "path"))
        scanned.append(values(spark.read.parquet(*files), "file_name"))

    publisher = Publisher(
        spark, FolderTopic(spark, f"{tmp_path}/topic"), f"{tmp_path}/state"
    )
    with settings(spark, {BATCH_BYTES_SETTING: "1000"}):
        with mock.patch.object(publisher, "_publish_load", record_scan):
            watch_raw_table(input_dir, publisher, StreamRun(f"{tmp_path}/progress"))
    assert scanned == [["a", "a"], ["b", "b"], ["c", "c"]]


def generate_messages(spark, count: int) -> DataFrame:
    return spark.range(count).select(
        col("id").alias("msg_offset"),
        sha2(col("id").cast("string"), 512).alias("msg_value"),
    )


def test_publish_writes_multiple_files_for_parallel_reads(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    topic.publish(generate_messages(spark, 10_000), "all")
    assert len(topic.read().inputFiles()) >= min(
        spark.sparkContext.defaultParallelism, 4
    )
    ordered_rows = values(
        topic.read(), "_metadata.file_name", "_metadata.row_index", "msg_offset"
    )
    assert [offset for _, _, offset in ordered_rows] == list(range(10_000))


def test_match_rules_are_learned_without_rejoining_resolved_groups(spark):
    # Synthetic data: pairs of distinct people who match on name only.
    people = [
        (f"{n}" * 9, 1, f"{n // 2}", f"{n // 2}", *[f"{n}"] * 4) for n in range(10)
    ]
    attributes_ddl = ", ".join(f"{name} string" for name in linkage.TRAITS)
    with mock.patch.object(linkage, "lookup", wraps=linkage.lookup) as lookup_spy:
        rules = linkage.learn_match_rules(
            make_df(spark, people, f"email string, sales bigint, {attributes_ddl}")
        )
    assert sum(call.args[1].count() for call in lookup_spy.call_args_list) == 0
    assert len(rules) == 14 and ("first_name", "last_name") not in rules


def test_each_archive_batch_has_multiple_files_for_parallel_reads(spark, tmp_path):
    generate_messages(spark, 120_000).write.parquet(f"{tmp_path}/archive")
    topic = ArchivedTopic(spark, f"{tmp_path}/archive", least_batches=3)
    run = StreamRun(f"{tmp_path}/progress")
    batch_sizes = []
    run.on_arrival(
        topic.stream_in_order(run.checkpoint),
        lambda batch: batch_sizes.append(batch.count()),
    )
    assert len(batch_sizes) == 3 and sum(batch_sizes) == 120_000
    files = list((tmp_path / "progress" / "archive").glob("*.parquet"))
    assert len(files) >= 3 * min(spark.sparkContext.defaultParallelism, 4)


def test_export_does_not_shuffle_attributes_as_separate_columns(
    spark, at_scale, awkward_dir
):
    inputs = InputTables(spark, awkward_dir)
    records = denormalize_sales(inputs.fact(), inputs.dimensions(), inputs.dates())
    shuffled_columns = set().union(*get_shuffle_columns(records))
    assert "sale_id" in shuffled_columns
    assert not shuffled_columns & {
        "customer_email",
        "seller_email",
        "product_name",
        "store_name",
    }
    assert records.count() == inputs.fact().count()
