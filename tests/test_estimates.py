"""Tests that sketch estimates are within their documented error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from starloom.queries import estimates
from starloom.queries.shared_sql import (
    DIMENSION_NAMES,
    SALES_CTES,
    build_natural_key,
    normalized,
    union,
)
from tests.support import data_dir, fetch_sql_rows, values

NATURAL_KEYS_SQL = union(
    f"SELECT '{name}' AS dim_name, {build_natural_key(name)} AS key FROM sale_rows"
    for name in DIMENSION_NAMES
)


@pytest.fixture(params=["large", "awkward"])
def folder(request, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else data_dir("sf0.1")


def test_dimension_sizes(spark, folder):
    sql = f"SELECT dim_name, count(*), count(DISTINCT key) FROM ({NATURAL_KEYS_SQL}) GROUP BY 1 ORDER BY 1"
    expected = [
        (*row, pytest.approx(cardinality, rel=0.03))
        for *row, cardinality in fetch_sql_rows(sql, folder)
    ]
    assert values(estimates.approx_dimension_sizes(spark, folder)) == expected


def test_hot_keys(spark, folder):
    counts = fetch_sql_rows(
        f"SELECT *, count(*) FROM ({NATURAL_KEYS_SQL}) GROUP BY ALL", folder
    )
    exact_counts = {(dim_name, key): count for dim_name, key, count in counts}
    row_count = sum(exact_counts.values()) / len(DIMENSION_NAMES)
    actual = estimates.approx_hot_keys(spark, folder).collect()
    assert {key for key, count in exact_counts.items() if count >= row_count / 100} <= {
        r[:2] for r in actual
    }
    for row in actual:
        assert row.rows_read == row_count and exact_counts[row[:2]] >= row_count / 200
        assert abs(row.estimated_rows - exact_counts[row[:2]]) <= row_count / 1000


def test_sale_quantiles(spark, folder):
    sql = f"""
        SELECT {normalized("category")}, list(total_price ORDER BY total_price)
        FROM star_fact LEFT JOIN star_product USING (product_id)
        WHERE total_price IS NOT NULL GROUP BY 1 ORDER BY 1"""
    actual = values(estimates.approx_sale_quantiles(spark, folder))
    for (category, totals), row in zip(
        fetch_sql_rows(sql, folder), actual, strict=True
    ):
        assert row[:2] == (category, len(totals))
        tolerance = len(totals) / 1000 + 1
        for quantile, value in zip((0.5, 0.9, 0.99), row[2:]):
            min_rank = bisect_left(totals, value) + 1
            max_rank = bisect_right(totals, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(totals)
                <= max_rank + tolerance
            )


def test_customer_reach(spark, folder):
    sql = f"""
        WITH {SALES_CTES}
        SELECT {normalized("country")}, grain, date_trunc(grain, sale_date)::DATE, count(*),
               count(DISTINCT customer_id)
        FROM dated LEFT JOIN star_store USING (store_id),
             unnest(['month', 'quarter', 'year']) grains(grain)
        WHERE customer_id <> 0 GROUP BY ALL ORDER BY ALL"""
    expected = [
        (*row, pytest.approx(count, rel=0.03, abs=1))
        for *row, count in fetch_sql_rows(sql, folder)
    ]
    assert values(estimates.approx_customer_reach(spark, folder)) == expected
