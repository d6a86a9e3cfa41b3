"""Test the tables written by maintenance jobs. Return values are checked against SQL elsewhere."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from starloom.model import (
    CUSTOMER,
    DIM_DATE,
    DIMENSIONS,
    FACT_SALES,
    RAW_FIELDS,
    REGISTRY_SCHEMA,
)
from starloom.plans import maintain
from starloom.plans.prepare import deduplicate_records
from starloom.plans.summary import MonthlySummary
from starloom.sinks.star import Star
from starloom.sinks.tables import Table
from starloom.sources.tables import InputTables
from tests.support import make_df, make_message, messages, values


@pytest.fixture
def inputs(spark, awkward_dir) -> InputTables:
    return InputTables(spark, awkward_dir)


def test_add_inferred_members_is_idempotent_and_preserves_existing_rows(
    spark, inputs, tmp_path
):
    star = Star(spark, str(tmp_path)).create()
    report_df = maintain.add_inferred_members(inputs.fact(), inputs.dimensions(), star)
    added = values(report_df, "dim_name")
    assert maintain.add_inferred_members(
        inputs.fact(), star.read_dimensions(), star
    ).isEmpty()
    for dimension in DIMENSIONS:
        df = star.dimensions[dimension].read()
        existing_df = df.where("is_placeholder IS NOT TRUE").select(
            dimension.table.column_names
        )
        assert values(existing_df) == values(inputs.dimension(dimension))
        placeholders = values(df.where("is_placeholder"), *dimension.attribute_names)
        assert placeholders == [(None,) * len(dimension.attributes)] * added.count(
            dimension.name
        )


def test_merge_duplicate_customers_remaps_sales_without_data_loss(
    spark, inputs, tmp_path
):
    star = Star(spark, str(tmp_path)).create()
    customers = inputs.dimension(CUSTOMER)
    duplicates_df = maintain.merge_duplicate_customers(customers, inputs.fact(), star)
    id_map = dict(values(duplicates_df, "customer_id", "survivor_id"))
    columns = ("sale_id", "total_price", "customer_id")
    expected = [
        (*sale, id_map.get(old, old)) for *sale, old in values(inputs.fact(), *columns)
    ]
    assert values(star.fact.read(), *columns) == expected
    remaining_ids = [n for n in values(customers, "customer_id") if n not in id_map]
    assert values(star.dimensions[CUSTOMER].read(), "customer_id") == remaining_ids


def test_repair_message_ids_applies_registry_ids_and_preserves_other_values(
    spark, tmp_path
):
    registry_df = make_df(
        spark, [("seller", "a", 7), ("store", "|", 8)], REGISTRY_SCHEMA
    )
    messages_df = messages(
        spark,
        make_message(1, {"seller_email": " A", "seller_id": 1, "store_id": 2}),
        make_message(2, {"seller_email": "b", "seller_id": 3}),
    )
    maintain.repair_message_ids(messages_df, registry_df, str(tmp_path))
    sales = Table(spark, f"{tmp_path}/sales").read()
    assert values(sales, "seller_email", "seller_id", "store_id") == [
        (" A", 7, 2),
        ("b", 3, None),
    ]


def test_deduplicate_records_preserves_all_fields(inputs, tmp_path):
    deduped = deduplicate_records(inputs.raw_sales(), str(tmp_path))
    assert values(deduped, *RAW_FIELDS) == values(
        inputs.raw_sales().select(*RAW_FIELDS).distinct()
    )


def test_rewrite_fact_by_month_is_idempotent(spark, inputs, tmp_path):
    for _ in range(2):
        manifest = maintain.rewrite_fact_by_month(
            inputs.fact(), inputs.dates(), str(tmp_path)
        )
    table = Table(spark, str(tmp_path))
    assert values(table.read().drop("month_start")) == values(inputs.fact())
    assert len(list(Path(table.location()).glob("*/month_start=*"))) == manifest.count()


def test_summary_refresh_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path
):
    january = date(24, 1, 1)
    february = date(2024, 2, 1)
    dates = make_df(
        spark, [(1, date(24, 1, 9)), (2, date(2024, 2, 9))], DIM_DATE.schema()
    )
    summary = MonthlySummary(spark, str(tmp_path))

    def apply_load(load_id: str, *date_ids: int | None) -> set[str]:
        sales = make_df(
            spark,
            [{"date_id": n, "store_id": 1} for n in date_ids],
            FACT_SALES.schema(),
        )
        summary.apply(sales, dates, load_id)
        return set(summary.read().inputFiles())

    old_files = apply_load("load-1", 1, 2, None)
    new_files = apply_load("load-2", 1, 99)
    assert {path.split("/")[-2] for path in old_files & new_files} == {
        "month_start=2024-02-01"
    }
    assert apply_load("load-1", 1, 2, None) == new_files
    sales = values(summary.read(), "month_start", "sales")
    assert sales == [(None, 2), (january, 2), (february, 1)]
