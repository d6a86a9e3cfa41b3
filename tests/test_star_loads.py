from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from random import Random
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from starloom.audits.integrity import (
    OrphanError,
    find_constraint_violations,
    verify_foreign_keys,
)
from starloom.model import (
    CUSTOMER,
    DIMENSIONS,
    ID_COLUMNS,
    PRODUCT,
    REGISTRY_SCHEMA,
    STORE,
)
from starloom.plans.load import FileLoader
from starloom.plans.upsert import DimensionLoader
from starloom.sinks.catalog import register_star
from starloom.sinks.star import Star
from starloom.sources.tables import InputTables
from tests.support import (
    data_dir,
    failing,
    make_df,
    make_message,
    messages,
    raw_sales,
    values,
)

MONDAY = datetime(2025, 1, 6)
TUESDAY = datetime(2025, 1, 7)
LONG_PHONE = "5" * 21


@pytest.fixture(params=["rewritten", "deferred"])
def star(request, spark, tmp_path) -> Star:
    if request.param == "deferred":
        request.getfixturevalue("deferred_merges")
    return Star(spark, f"{tmp_path}/star")


def collect_star_tables(star: Star) -> dict[str, list]:
    return {spec.name: values(table.read()) for spec, table in star.tables().items()}


def verify(star: Star) -> None:
    verify_foreign_keys(star.fact.read(), star.read_dimensions(), star.dates.read())


def test_backfill_keeps_latest_valid_row_and_is_idempotent(spark, tmp_path):
    raw_df = raw_sales(
        spark,
        {"customer_email": "A@x", "customer_age": "30", "sale_date": "5/14/2021"},
        {"customer_email": "", "customer_age": "40", "sale_date": "1/2/2020"},
        {
            "customer_email": " a@X ",
            "product_weight": "1000000",
            "store_phone": LONG_PHONE,
        },
        {"customer_email": "a@x", "customer_age": "99", "sale_quantity": "x"},
    )
    star = Star(spark, str(tmp_path))
    FileLoader(star, MONDAY).backfill(raw_df)
    dimensions = star.read_dimensions()
    customers = values(dimensions[CUSTOMER], "customer_id", "email", "age")
    assert customers == [(0, "", 40), (1, " a@X ", None)]
    assert values(dimensions[PRODUCT], "weight") == [Decimal(1_000_000)]
    assert values(dimensions[STORE], "phone") == [LONG_PHONE]
    assert values(star.dates.read(), "date_id", "day_of_week") == [
        (1, "Friday"),
        (2, "Thursday"),
    ]
    assert values(star.rejected_rows.read(), "customer_age") == ["99"]

    snapshot = collect_star_tables(star)
    with failing(star.rejected_rows, "replace"):
        FileLoader(star, MONDAY).backfill(raw_df)
    with pytest.raises(ValueError, match="backfill must be finished"):
        FileLoader(star, TUESDAY).append(raw_df)
    FileLoader(star, MONDAY).backfill(raw_df)
    assert FileLoader(star, TUESDAY).append(raw_df) == []
    assert collect_star_tables(star) == snapshot


def test_append_retry_recovers_from_failed_fact_write(spark, star):
    old_rows = [
        {"customer_email": "a", "sale_date": "1/1/2024"},
        {"customer_email": ""},
    ]
    new_rows = [
        {"file_name": "b.csv", "customer_email": "b", "sale_date": "1/2/2024"},
        {"file_name": "b.csv", "customer_email": "A", "sale_date": "01/01/2024"},
    ]
    FileLoader(star, MONDAY).backfill(raw_sales(spark, *old_rows))
    with failing(star.fact, "append"):
        FileLoader(star, TUESDAY).append(raw_sales(spark, *old_rows, *new_rows))
    with pytest.raises(ValueError, match="needs the rows of b.csv"):
        FileLoader(star, TUESDAY).append(raw_sales(spark, *old_rows))
    FileLoader(star, TUESDAY).append(raw_sales(spark, *old_rows, *new_rows))

    sales = values(star.fact.read(), "sale_id", "customer_id", "date_id")
    assert sales == [(1, 1, 1), (2, 0, None), (3, 3, 2), (4, 1, 1)]
    customers = values(
        star.dimensions[CUSTOMER].read(), "customer_id", "email", "created_at"
    )
    assert customers == [(0, "", MONDAY), (1, "A", MONDAY), (3, "b", TUESDAY)]


def test_upsert_keeps_highest_offset_regardless_of_batch_order(spark, star):
    existing = [
        {"store_id": 1, "name": "x"},
        {"store_id": 2, "created_at": datetime(2999, 1, 1)},
    ]
    star.create().adopt({STORE: make_df(spark, existing, STORE.table.schema())})
    newer_batch = [
        make_message(9, {"store_id": 1, "store_city": "new"}),
        make_message(8, {"store_id": 3, "store_name": "new"}),
    ]
    older_batch = [
        make_message(n, {"store_id": n, "store_name": "old"}) for n in (1, 2, 3)
    ]
    DimensionLoader(star, [STORE], MONDAY).load_messages(
        messages(spark, *newer_batch), "late"
    )
    DimensionLoader(star, [STORE], TUESDAY).load_messages(
        messages(spark, *older_batch), "early"
    )
    assert values(
        star.dimensions[STORE].read(), "store_id", "name", "city", "created_at"
    ) == [
        (1, None, "new", None),
        (2, "old", None, datetime(2999, 1, 1)),
        (3, "new", None, MONDAY),
    ]


def test_file_load_overwrites_streamed_dimension_row(spark, tmp_path):
    star = Star(spark, str(tmp_path)).create()
    batch_df = messages(
        spark, make_message(2**40, {"product_id": 1, "product_name": "streamed"})
    )
    DimensionLoader(star, [PRODUCT], MONDAY).load_messages(batch_df, "topic")
    loader = FileLoader(star, TUESDAY)
    loader.registry.replace(
        make_df(spark, [("product", "filed||", 1)], REGISTRY_SCHEMA)
    )
    loader.append(raw_sales(spark, {"product_name": "filed", "product_weight": "1e5"}))
    products = values(star.dimensions[PRODUCT].read(), "name", "weight", "created_at")
    assert products == [("filed", 100_000, MONDAY)]


def test_append_quarantines_dimension_rows_over_column_limits_but_keeps_sales(
    spark, tmp_path
):
    raw_df = raw_sales(
        spark,
        {"store_name": "a", "store_phone": "1"},
        {"store_name": "A", "store_phone": LONG_PHONE, "product_weight": "1e6"},
        {"store_name": "b", "store_phone": LONG_PHONE},
    )
    star = Star(spark, str(tmp_path))
    FileLoader(star, MONDAY).append(raw_df)
    stores = values(star.dimensions[STORE].read(), "store_id", "name", "is_placeholder")
    assert stores == [(1, "a", None), (2, None, True)]
    assert values(star.fact.read(), "sale_id", "store_id") == [(1, 1), (2, 1), (3, 2)]
    quarantined = values(star.refused_rows.read(), "row_no", "dim_name", "member_id")
    assert quarantined == [(2, "product", 1), (2, "store", 1), (3, "store", 2)]


def test_backfill_scans_raw_sales_twice(spark, tmp_path):
    original_parquet = DataFrameWriter.parquet
    scans = []

    def parquet_spy(writer: DataFrameWriter, *args, **kwargs) -> None:
        scans.extend(path for path in writer._df.inputFiles() if "sale_rows" in path)
        original_parquet(writer, *args, **kwargs)

    raw_df = InputTables(spark, data_dir("sf0.001")).raw_sales()
    with mock.patch.object(DataFrameWriter, "parquet", parquet_spy):
        FileLoader(Star(spark, str(tmp_path)), MONDAY).backfill(raw_df)
    assert len(scans) == 2


def test_mixed_file_and_topic_loads_match_sequential_upserts(spark, star):
    rng = Random(1)
    table = star.create().dimensions[STORE]
    expected = {}
    for load_id in map(str, range(6)):
        rows = [
            (n, load_id, rng.choice([None, *range(4)]))
            for n in rng.sample(range(99), 70)
        ]
        table.merge(
            make_df(spark, rows, "store_id long, name string, last_offset long"),
            load_id,
        )
        for store_id, name, offset in rows:
            _, max_offset = expected.get(store_id, (None, None))
            if offset is None or max_offset is None or offset > max_offset:
                expected[store_id] = name, max_offset if offset is None else offset
    actual = values(table.read(), "store_id", "name", "last_offset")
    assert actual == [(store_id, *row) for store_id, row in sorted(expected.items())]


def test_orphaned_foreign_key_fails_verification(spark, tmp_path):
    star = Star(spark, str(tmp_path)).create()
    star.adopt(
        fact=make_df(spark, [(1, None), (2, 0)], "sale_id bigint, seller_id bigint")
    )
    with pytest.raises(OrphanError, match="sale 2 refers to seller 0"):
        verify(star)


def test_detects_null_and_duplicate_primary_keys(spark):
    stores = make_df(
        spark, [{"store_id": n} for n in (None, 1, 2, 2, 2)], STORE.table.schema()
    )
    violations = values(
        find_constraint_violations({STORE.table: stores}), "row_id", "problem"
    )
    assert violations == [(None, "missing"), (2, "repeated")]


def test_catalog_exposes_merged_rows_with_declared_columns(spark, star):
    register_star(star.create(), "shop")
    for offset in (1, 2):
        sale_df = messages(
            spark, make_message(offset, {"store_id": 1, "store_name": f"v{offset}"})
        )
        DimensionLoader(star, [STORE]).load_messages(sale_df, str(offset))
    register_star(star.create(), "shop")
    assert spark.table("shop.dim_store").columns == STORE.table.column_names
    assert values(spark.sql("SELECT store_id, name FROM shop.dim_store")) == [(1, "v2")]


def test_catalog_exposes_all_fact_rows_after_compaction(spark, tmp_path):
    star = Star(spark, str(tmp_path)).create()
    for n in range(4):
        star.fact.append(spark.range(n, n + 1).toDF("sale_id"), str(n)).fold(beyond=2)
        register_star(star, "folded")
        assert values(spark.table("folded.fact_sales"), "sale_id") == list(range(n + 1))


def test_register_star_does_not_overwrite_unrelated_catalog_table(spark, tmp_path):
    spark.sql("CREATE SCHEMA theirs")
    spark.range(3).write.saveAsTable("theirs.dim_customer")
    with pytest.raises(ValueError, match="belongs to something else"):
        register_star(Star(spark, str(tmp_path)).create(), "theirs")
    assert spark.table("theirs.dim_customer").count() == 3
