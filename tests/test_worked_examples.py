"""Test reports, histories and audits on a small synthetic dataset against hand-computed results."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from starloom.queries import discover_queries
from tests.awkward import write_tables
from tests.support import START_TIME, assert_same_rows, make_message

DEC_30 = date(2022, 12, 30)
JAN_2 = date(2023, 1, 2)
MAR_1 = date(2023, 3, 1)
DECEMBER = date(2022, 12, 1)
JANUARY = date(2023, 1, 1)


def at_minute(minutes: int):
    return START_TIME + timedelta(minutes=minutes)


def make_sale_row(row_no: int, price: str, quantity: str, total: str, **fields) -> dict:
    measures = {
        "product_price": price,
        "sale_quantity": quantity,
        "sale_total_price": total,
    }
    return {"file_name": "f", "row_no": row_no, **measures, **fields}


STAR = {
    "star_date": [(1, DEC_30), (2, JAN_2), (3, MAR_1), (4, None)],
    # Columns: sale, date, customer, seller, product, store and supplier IDs, quantity, total price.
    "star_fact": [
        (1, 1, 1, 1, 1, 1, 0, 1, 10),
        (2, 1, 1, 2, 2, 1, 0, 2, 10),
        (3, 2, 2, 1, 1, 1, 0, 1, 15),
        (4, 2, 2, 2, 2, 1, None, 1, 15),
        (5, 3, 2, None, 9, 1, None, -1, -10),
        (6, 3, 0, 0, 1, 1, None, None, None),
        (7, 4, 3, None, None, None, None, 5, 40),
    ],
    "star_customer": [
        {"customer_id": 0, "email": " "},
        {"customer_id": 1, "email": "ab@x", "first_name": "Ann", "pet_type": "Cat"},
        {"customer_id": 2, "email": " ABC@x", "first_name": "ann ", "pet_type": " cat"},
        {"customer_id": 4, "email": "ba@x"},
    ],
    "star_seller": [
        {"seller_id": n, "country": country, "email": f"s{n}"}
        for n, country in enumerate(["FR", "FR", " fr", "fr", None])
    ],
    "star_product": [
        {
            "product_id": 1,
            "name": "Ball",
            "category": "Toy",
            "rating": 4,
            "expiry_date": JAN_2,
        },
        {
            "product_id": 2,
            "name": "Ball",
            "category": "toy ",
            "rating": 0,
            "release_date": JAN_2,
        },
    ],
    "star_store": [{"store_id": 1, "name": "S", "country": "FR", "phone": "1"}],
    "star_supplier": [
        {"supplier_id": 0},
        {"supplier_id": 5, "name": "Idle", "email": "new"},
    ],
    "key_registry": [
        *(
            ("customer", key, n)
            for key, n in [("ab@x", 1), ("abc@x", 2), ("ba@x", 4), ("gone", 3)]
        ),
        *(("seller", f"s{n}", n) for n in range(1, 5)),
        ("product", "ball||toy", 1),
        ("store", "s|", 1),
        ("supplier", "old", 5),
    ],
}
INPUT_TABLES = {
    "topic_messages": [
        make_message(1, {"customer_id": 0, "customer_email": "a"}, 10),
        make_message(2, {"customer_id": 0, "customer_email": "a"}, 10),
        make_message(4, {"customer_id": 0, "customer_email": "b"}, 20),
        make_message(5, {"customer_id": 0, "customer_email": " A"}, 15),
        make_message(6, {"store_id": 1, "store_name": "S", "store_phone": "2"}, 20),
        make_message(7, {"store_id": 1, "store_name": "S", "store_country": "FR"}, 20),
        make_message(8, {"store_id": 2**31, "store_phone": "5" * 21}, 20),
        make_message(
            9,
            {"product_id": 7, "product_price": 1.005, "sale_date_sql": "2023-12-31"},
            20,
        ),
        make_message(
            10, {"product_id": 7, "product_price": 2, "sale_date_sql": "2024-01-01"}, 20
        ),
        make_message(
            11,
            {"product_id": 7, "product_price": 9, "sale_date_sql": "2024-01-01"},
            1440,
        ),
        make_message(12, "unreadable", 1439),
    ],
    "sale_rows": [
        make_sale_row(
            1, "1.005", "2", "2.04", supplier_email="b", supplier_phone="+1 2"
        ),
        make_sale_row(
            2, "1.005", "-2", "-2.05", supplier_email="C", supplier_phone="1-2"
        ),
        make_sale_row(
            3, "1", "", "9", supplier_email="c", supplier_phone="3", store_name="a|"
        ),
        make_sale_row(
            4, "x", "1", "9", supplier_email="a", supplier_phone="3", store_name=" A|"
        ),
        make_sale_row(
            5, "1", "1", "1", supplier_email="d", store_name="a", store_city="|"
        ),
    ],
}


def expected_rolling_rows(category: str, revenue: dict[date, int]) -> list[tuple]:
    days = [DEC_30 + timedelta(days=n) for n in range((MAR_1 - DEC_30).days + 1)]

    def rolling_sum(day: date, span: int) -> int:
        return sum(
            amount
            for sold_on, amount in revenue.items()
            if 0 <= (day - sold_on).days < span
        )

    return [
        (category, day, *(rolling_sum(day, span) for span in (1, 7, 28)))
        for day in days
    ]


def version(
    version_no: int, email: str, minute: int, start: int, end: int | None
) -> tuple:
    return (
        0,
        version_no,
        None,
        None,
        None,
        email,
        *[None] * 5,
        at_minute(minute),
        start,
        end,
    )


MONEY_TYPE = "decimal(22,2)"
TOTALS_DDL = f"sales bigint, units bigint, revenue {MONEY_TYPE}"

EXPECTED = {
    "revenue_calendar_rollup": (
        f"grain string, year int, quarter int, month int, {TOTALS_DDL}, customers bigint",
        ("month", 2022, 4, 12, 2, 3, 20, 1),
        ("month", 2023, 1, 1, 2, 2, 30, 1),
        ("month", 2023, 1, 3, 2, -1, -10, 1),
        ("quarter", 2022, 4, None, 2, 3, 20, 1),
        ("quarter", 2023, 1, None, 4, 1, 20, 1),
        ("year", 2022, None, None, 2, 3, 20, 1),
        ("year", 2023, None, None, 4, 1, 20, 1),
        ("total", None, None, None, 6, 4, 40, 2),
    ),
    "sales_cube": (
        f"country string, pet_type string, category string, {TOTALS_DDL}",
        *((country, "cat", "toy", 4, 5, 50) for country in ("fr", None)),
        *((country, "cat", "", 1, -1, -10) for country in ("fr", None)),
        *((country, "cat", None, 5, 4, 40) for country in ("fr", None)),
        *((country, "", "toy", 1, 0, 0) for country in ("fr", None)),
        *((country, None, "toy", 5, 5, 50) for country in ("fr", None)),
        *(
            ("", pet, category, 1, 5, 40)
            for pet in ("", None)
            for category in ("", None)
        ),
        ("fr", "", None, 1, 0, 0),
        ("fr", None, "", 1, -1, -10),
        ("fr", None, None, 6, 4, 40),
        (None, "", "", 1, 5, 40),
        (None, "", None, 2, 5, 40),
        (None, None, "", 2, 4, 30),
        (None, None, None, 7, 9, 80),
    ),
    "store_monthly_growth": (
        f"store_id bigint, month_start date, revenue {MONEY_TYPE}, previous_revenue {MONEY_TYPE}, "
        f"growth double, year_to_date {MONEY_TYPE}",
        (1, DECEMBER, 20, None, None, 20),
        (1, JANUARY, 30, 20, 0.5, 30),
        (1, MAR_1, -10, None, None, 20),
    ),
    "rolling_category_revenue": (
        f"category string, sale_date date, revenue {MONEY_TYPE}, revenue_7d {MONEY_TYPE}, "
        f"revenue_28d {MONEY_TYPE}",
        *expected_rolling_rows("toy", {DEC_30: 20, JAN_2: 30}),
        *expected_rolling_rows("", {MAR_1: -10}),
    ),
    "customer_value": (
        f"customer_id bigint, sales bigint, revenue {MONEY_TYPE}, first_date date, last_date date, "
        "active_days int, recency_days int, place bigint, running_share double",
        (3, 1, 40, None, None, 0, None, 1, 0.5),
        (1, 2, 20, DEC_30, DEC_30, 1, 61, 2, 0.75),
        (2, 3, 20, JAN_2, MAR_1, 2, 0, 3, 1.0),
    ),
    "cohort_retention": (
        "cohort_month date, months_after int, active_customers bigint, cohort_size bigint, "
        "retention double",
        (DECEMBER, 0, 1, 1, 1.0),
        (JANUARY, 0, 1, 1, 1.0),
        (JANUARY, 2, 1, 1, 1.0),
    ),
    "seller_ranking": (
        f"seller_id bigint, country string, sales bigint, revenue {MONEY_TYPE}, place bigint, "
        "country_share double",
        (1, "fr", 2, 25, 1, 0.5),
        (2, "fr", 2, 25, 1, 0.5),
        (3, "fr", 0, 0, 3, 0.0),
        (4, "", 0, 0, 1, None),
    ),
    "supplier_scorecard": (
        f"supplier_id bigint, name string, {TOTALS_DDL}, products bigint, stores bigint, "
        "mean_rating double",
        (0, None, 3, 4, 35, 2, 1, 4.0),
        (5, "Idle", 0, 0, 0, 0, 0, None),
    ),
    "top_products_per_category": (
        f"category string, place int, product_id bigint, name string, {TOTALS_DDL}",
        ("toy", 1, 1, "Ball", 3, 2, 25),
        ("toy", 2, 2, "Ball", 2, 3, 25),
    ),
    "products_bought_together": (
        "product_id bigint, other_id bigint, baskets bigint, lift double",
        (1, 2, 2, 1.0),
    ),
    "sales_outside_shelf_life": (
        "sale_id bigint, product_id bigint, store_id bigint, sale_date date, problem string, "
        "days_outside int",
        (2, 2, 1, DEC_30, "unreleased", 3),
        (6, 1, 1, MAR_1, "expired", 58),
    ),
    "customer_history": (
        "customer_id bigint, version_no int, first_name string, last_name string, age int, "
        "email string, country string, postal_code string, pet_type string, pet_name string, "
        "pet_breed string, valid_from timestamp_ntz, from_offset bigint, to_offset bigint",
        version(1, "a", 10, 1, 4),
        version(2, "b", 20, 4, 5),
        version(3, " A", 15, 5, None),
    ),
    "product_price_as_of": (
        "msg_offset bigint, product_id bigint, sale_date date, price_as_of decimal(10,2), "
        "quote_offset bigint",
        (9, 7, date(2023, 12, 31), None, None),
        (10, 7, START_TIME.date(), 2, 10),
        (11, 7, START_TIME.date(), 2, 10),
    ),
    "dimension_counts": (
        "t string, count bigint",
        ("dim_customer", 4),
        ("dim_seller", 5),
        ("dim_product", 2),
        ("dim_store", 1),
        ("dim_supplier", 2),
    ),
    "check_foreign_keys": (
        "sale_id bigint, dim_name string, missing_id bigint",
        (5, "product", 9),
        (7, "customer", 3),
    ),
    "check_sale_totals": (
        "file_name string, row_no bigint, price decimal(10,2), quantity int, "
        f"total_price decimal(12,2), expected {MONEY_TYPE}, difference {MONEY_TYPE}",
        ("f", 2, Decimal("1.01"), -2, *map(Decimal, ("-2.05", "-2.02", "-0.03"))),
    ),
    "check_table_limits": (
        "msg_offset bigint, dim_name string, column_name string, problem string, text_length int",
        (8, "store", "store_id", "out_of_range", None),
        (8, "store", "phone", "too_long", 21),
    ),
    "late_message_report": (
        "msg_offset bigint, sent_at timestamp_ntz, clock timestamp_ntz, lag_micros bigint",
        (5, at_minute(15), at_minute(20), 300_000_000),
        (12, at_minute(1439), at_minute(1440), 60_000_000),
    ),
    "erased_attribute_audit": (
        "dim_name string, member_id bigint, column_name string, last_known string, "
        "known_offset bigint, erased_offset bigint",
        ("store", 1, "phone", "2", 6, 7),
    ),
    "preview_dimension_changes": (
        "dim_name string, member_id bigint, msg_offset bigint, changed_columns array<string>",
        ("customer", 0, 5, ["email"]),
        ("store", 1, 7, ["phone"]),
    ),
    "key_separator_collisions": (
        "dim_name string, natural_key string, variants bigint, sales bigint",
        ("store", "a||", 2, 3),
    ),
    "reused_id_conflicts": (
        "dim_name string, member_id bigint, natural_key string, messages bigint, "
        "first_offset bigint, last_offset bigint, is_latest boolean",
        ("customer", 0, "a", 3, 1, 5, True),
        ("customer", 0, "b", 1, 4, 4, False),
    ),
    "reconcile_registry": (
        "dim_name string, member_id bigint, registry_key string, stored_key string, problem string",
        ("customer", 3, "gone", None, "not_stored"),
        ("product", 2, None, "ball||toy", "not_registered"),
        ("supplier", 5, "old", "new", "overwritten"),
    ),
    "near_duplicate_customers": (
        "customer_id bigint, other_id bigint, email_key string, other_email_key string, "
        "same_name boolean",
        (1, 2, "ab@x", "abc@x", True),
    ),
    "supplier_identity_clusters": (
        "email_key string, cluster_key string, cluster_size bigint",
        *((email, "a", 3) for email in "abc"),
        ("d", "d", 1),
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = write_tables(tmp_path_factory.mktemp("example"), **STAR, **INPUT_TABLES)

    def run_query(name: str) -> tuple[str, list[dict]]:
        result_df = discover_queries()[name](spark, input_dir)
        return result_df.schema.simpleString(), result_df.toArrow().to_pylist()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_schema_and_rows(results, name):
    (ddl, *rows), (actual_schema, actual_rows) = EXPECTED[name], results[name].result()
    schema = StructType.fromDDL(ddl)
    assert actual_schema == schema.simpleString()
    assert_same_rows(
        actual_rows, [dict(zip(schema.names, row, strict=True)) for row in rows]
    )
