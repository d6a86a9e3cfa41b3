from __future__ import annotations

import json
import os
from collections import Counter
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from starloom.model import ARRIVAL_ORDER, DIMENSIONS
from starloom.operators.cleanse import OnBadMeasure
from starloom.operators.keys import attach_ids, issue_ids
from starloom.operators.planning import BATCH_BYTES_SETTING
from starloom.plans.load import FileLoader
from starloom.plans.prepare import enrich_sales, quarantine_bad_rows
from starloom.plans.publish import Publisher
from starloom.queries.ingest import (
    publish_csv_sales,
    publish_in_key_order,
    watch_csv_folder,
)
from starloom.queries.ingest_sql import RESUME_FILE_PUBLISH
from starloom.queries.loads import load_csv_to_dimensions
from starloom.sinks.registry import KeyRegistry
from starloom.sinks.star import Star
from starloom.sources.landing import Landing
from starloom.sources.messages import decode_sales
from starloom.sources.topic import FolderTopic
from starloom.streaming.publishing import watch_landing
from starloom.streaming.runner import StreamRun
from tests import by_hand
from tests.support import (
    START_TIME,
    assert_same_rows,
    assert_same_table,
    data_dir,
    failing,
    make_df,
    raw_sales,
    settings,
    run_sql,
    values,
)


class PublisherHarness:
    """Manage a landing directory and recreate the publisher from persisted state for each run."""

    def __init__(self, spark, base_dir: Path):
        self.spark, self.home = spark, base_dir
        self.topic = FolderTopic(spark, f"{base_dir}/topic")
        self.landing = Landing(f"{base_dir}/landing")
        (base_dir / "landing").mkdir()

    def land(self, suffix: str, *records: str) -> None:
        lines = ["customer_email,sale_quantity", *records]
        (self.home / "landing" / f"MOCK_DATA{suffix}.csv").write_text("\n".join(lines))

    def publisher(self, **options) -> Publisher:
        return Publisher(self.spark, self.topic, f"{self.home}/state", **options)

    def sent(self) -> list[tuple]:
        sales = decode_sales(self.topic.read())
        return values(sales, "msg_offset", "customer_email", "customer_id")


@pytest.fixture
def site(spark, tmp_path) -> PublisherHarness:
    return PublisherHarness(spark, tmp_path)


def assert_published(messages: DataFrame, *batches: dict[str, str]) -> None:
    """Assert that the messages contain every enriched sale in full, ignoring redelivered files."""
    files, raw = {}, []
    for batch in batches:
        raw += by_hand.scan(
            {name: text for name, text in batch.items() if name not in files}
        )
        files = batch | files
    expected = by_hand.expected_published_sales(raw)
    undeclared = by_hand.undeclared(files)
    rows = messages.toArrow().to_pylist()
    rows_by_key = {(row["file_name"], row["row_no"]): row for row in rows}
    assert len(rows) == len(expected)
    for send_no, sale in enumerate(expected, start=1):
        row_key = sale["file_name"], sale["row_no"]
        row, fields = rows_by_key[row_key], {
            name: sale[name] for name in sale if name not in ARRIVAL_ORDER
        }
        assert json.loads(row.pop("msg_value")) == undeclared[row_key] | fields
        assert row.pop("msg_key") == (sale["supplier_email"] or "")
        assert row.items() <= (sale | {"send_no": send_no}).items()


def test_messages_contain_full_enriched_sale(spark, tables_dir):
    assert_published(
        publish_csv_sales(spark, tables_dir), by_hand.read_archived_files(tables_dir)
    )


def test_watched_folder_is_published_incrementally(spark):
    input_dir = data_dir("sf0.001")
    later_batches = (
        by_hand.read_archived_files(input_dir, "csv_arrivals", drop_no=n)
        for n in (1, 2)
    )
    assert_published(
        watch_csv_folder(spark, input_dir),
        by_hand.read_archived_files(input_dir),
        *later_batches,
    )


def test_key_partitioning_and_send_order_are_preserved_across_loads(spark):
    input_dir = data_dir("sf0.01")
    with settings(spark, {BATCH_BYTES_SETTING: "2000000"}):
        actual = publish_in_key_order(spark, input_dir).toArrow()
    expected = run_sql(RESUME_FILE_PUBLISH, input_dir).drop("send_no")
    assert_same_table(actual.drop(["partition_no", "partition_offset"]), expected)
    partition_by_key, partition_sizes = {}, Counter()
    for row in sorted(actual.to_pylist(), key=itemgetter(*ARRIVAL_ORDER)):
        assert row["partition_no"] == partition_by_key.setdefault(
            row["msg_key"], row["partition_no"]
        )
        assert row["partition_offset"] == partition_sizes[row["partition_no"]]
        partition_sizes[row["partition_no"]] += 1
    assert sorted(partition_sizes) == list(range(8))


def test_csv_load_keeps_latest_valid_row_per_dimension_member(spark, tables_dir):
    members = {}
    for sale in by_hand.expected_published_sales(
        by_hand.scan(by_hand.read_archived_files(tables_dir))
    ):
        for dimension in DIMENSIONS:
            if (row := by_hand.extract_valid_attributes(sale, dimension)) is None:
                continue
            members[dimension.name, sale[dimension.id_column]] = {
                **{name: row.get(name) for name in ("name", "email", "country")},
                "age": by_hand.number(row.get("age"), is_whole=True),
                "price": (
                    by_hand.round_to_cents(row["price"]) if "price" in row else None
                ),
            }
    expected = [
        {"dim_name": d, "member_id": n, **row} for (d, n), row in members.items()
    ]
    assert_same_rows(
        load_csv_to_dimensions(spark, tables_dir).toArrow().to_pylist(), expected
    )


def test_bad_row_consumes_an_id_and_skips_rest_of_file(site, caplog):
    site.land(" (1)", "a,1", "b,x", "c,1")
    site.land(" (10)", "d,1")
    site.land(" (2)", "b,1")
    site.land("", "c,1")
    site.land("_no_sales")
    site.publisher().publish_folder(site.landing)

    assert site.sent() == [(1, "a", 1), (2, "d", 3), (3, "b", 2), (4, "c", 4)]
    assert "bad measures cost 2 rows in 1 files" in caplog.text
    report = values(site.publisher().report())
    assert report[0] == ("file", "MOCK_DATA (1).csv", 3, 1, 2, 2)
    assert report[-2] == ("file", "MOCK_DATA_no_sales.csv", 0, 0, 0, None)
    assert report[-1] == ("total", None, 6, 4, 2, None)
    quarantine = site.publisher().quarantine.read()
    assert values(quarantine, "customer_email", "reason") == [
        ("b", "bad_measure"),
        ("c", "unread"),
    ]


def test_skip_row_policy_skips_only_the_bad_row(site):
    site.land("", "a,1", "b,x", "c,1")
    site.publisher(policy=OnBadMeasure.SKIP_ROW).publish_folder(site.landing)
    assert site.sent() == [(1, "a", 1), (2, "c", 3)]


def test_failed_load_resumes_before_new_files_are_processed(site):
    site.land("2", "a,1", " ,1")
    with failing(FolderTopic, "publish"):
        site.publisher().publish_folder(site.landing)
    with pytest.raises(ValueError, match="by the job that began it"):
        FileLoader(Star(site.spark, f"{site.home}/state"), START_TIME).append_folder(
            site.landing
        )
    site.land("1", "b,1", "A,1")
    for _ in range(2):
        site.publisher().publish_folder(site.landing)
        assert site.sent() == [(1, "a", 1), (2, " ", 0), (3, "b", 3), (4, "A", 1)]


def test_watched_folder_publishes_each_file_once_despite_checkpoint_loss(site):
    def run_watcher(checkpoint: str) -> None:
        watch_landing(
            site.landing, site.publisher(), StreamRun(f"{site.home}/{checkpoint}")
        )

    site.land("1", '"a\nb",1', ",1")
    run_watcher("progress")
    site.land("2", "c,1")
    # Backdate the mtime to simulate an old file that was just moved into the landing directory.
    os.utime(f"{site.landing.folder}/MOCK_DATA2.csv", (0, 10**9))
    for checkpoint in ("progress", "new-progress"):
        run_watcher(checkpoint)
        assert site.sent() == [(1, "a\nb", 1), (2, "", 0), (3, "c", 3)]


def test_backlog_is_processed_in_bounded_batches_in_file_name_order(site):
    for suffix in ("2", "1"):
        site.land(suffix, f"{suffix},1", "shared,1")
    with settings(site.spark, {BATCH_BYTES_SETTING: "10"}):
        watch_landing(
            site.landing, site.publisher(), StreamRun(f"{site.home}/progress")
        )
    assert site.sent() == [(1, "1", 1), (2, "shared", 2), (3, "2", 3), (4, "shared", 2)]
    assert len(list((site.home / "topic").iterdir())) == 2


def test_large_dimension_does_not_prevent_broadcasting_small_dimensions(spark):
    raw = raw_sales(spark, *({"customer_email": f"{n}@x.example"} for n in range(400)))
    ids = issue_ids(raw)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        plan = attach_ids(raw, ids)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 4
    # Expect two shuffles: one for the wide rows and one for the customer IDs.
    assert plan.count("hashpartitioning(file_name") == plan.count("SortMergeJoin") == 2


def test_ids_are_independent_of_batch_boundaries(
    spark, at_scale, eager_compaction, tmp_path
):
    emails = ["A@x", "", "b@x", " a@X ", "  ", "c@x", None]
    raw = raw_sales(spark, *({"customer_email": email} for email in emails))
    registry = KeyRegistry(spark, str(tmp_path)).create()
    for load_id, predicate in enumerate(["row_no <= 5", "row_no > 5"]):
        registry.extend(raw.where(predicate), str(load_id))
        registry.extend(raw.where(predicate), str(load_id))
    customer_filter = "dim_name = 'customer'"
    keys = values(registry.keys().where(customer_filter), "natural_key", "member_id")
    assert keys == [("a@x", 1), ("b@x", 3), ("c@x", 5)]
    assert values(registry.counters().where(customer_filter), "last_id") == [6]


def test_every_row_is_either_accepted_or_quarantined(spark, tmp_path):
    raw = raw_sales(
        spark, {"id": "1"}, {"id": "2", "sale_quantity": "3.0"}, {"id": "3"}
    )
    rejected = quarantine_bad_rows(raw, str(tmp_path)).select(raw.columns)
    accepted = spark.read.parquet(f"{tmp_path}/kept/v000001").select(raw.columns)
    assert values(accepted, "id") == ["1"]
    assert values(accepted.union(rejected)) == values(raw)


def test_missing_columns_default_to_blank_or_zero(spark, tmp_path):
    raw = make_df(
        spark,
        [("f", 1, " Acme ")],
        "file_name string, row_no bigint, store_name string",
    )
    (sale,) = enrich_sales(raw, str(tmp_path)).collect()
    assert sale.store_name == " Acme "
    assert (sale.store_id, sale.product_id, sale.customer_id) == (1, 1, 0)
    assert (sale.sale_quantity, sale.product_price, sale.sale_date_sql) == (
        0,
        0.0,
        None,
    )
