"""Test that each query exactly matches the result of its reference SQL, where one exists."""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from starloom.queries import discover_queries
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_table,
    data_dir,
    settings,
    run_sql,
)

QUERIES = discover_queries()


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert the plan has no Python UDF, Cartesian or nested loop join, or single-partition sort."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", plan)
    assert not re.search(r"Sort \[.*\n.*Exchange SinglePartition", plan)


def run_selected_queries(request, spark, input_dir: str) -> Iterator[dict[str, Future]]:
    """Run a test class's queries concurrently, checking the plans of Parquet writes and results."""
    write_parquet = DataFrameWriter.parquet

    def checked_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        assert_scalable_plan(writer._df)
        write_parquet(writer, *args, **kwargs)

    def run_query(name: str) -> pa.Table:
        result = QUERIES[name](spark, input_dir)
        assert_scalable_plan(result)
        return result.toArrow()

    tests = (item for item in request.session.items if item.cls is request.cls)
    query_names = [test.callspec.params["name"] for test in tests]
    with mock.patch.object(DataFrameWriter, "parquet", checked_write):
        with ThreadPoolExecutor(4) as pool:
            yield {name: pool.submit(run_query, name) for name in query_names}
            pool.shutdown(cancel_futures=True)


class TestSampleTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def runs(request, spark):
        yield from run_selected_queries(request, spark, data_dir("sf0.01"))

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_result(self, runs, name):
        actual = runs[name].result()
        assert_same_table(actual, run_sql(get_reference_sql(name), data_dir("sf0.01")))
        # The sample star schema has no constraint violations; all other queries should return rows.
        assert (actual.num_rows == 0) == (name == "check_stored_constraints")


class TestAwkwardRowsWithThePlansOfLargeTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def runs(request, spark, awkward_dir):
        with settings(spark, LARGE_SCALE_CONF):
            yield from run_selected_queries(request, spark, awkward_dir)

    @pytest.mark.parametrize("name", QUERIES)
    def test_result(self, runs, awkward_dir, name):
        actual = runs[name].result()
        assert actual.num_rows > 0
        if name in QUERIES_WITH_SQL:
            assert_same_table(actual, run_sql(get_reference_sql(name), awkward_dir))


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def runs(request, spark, empty_dir):
        yield from run_selected_queries(request, spark, empty_dir)

    @pytest.mark.parametrize("name", QUERIES)
    def test_result(self, runs, empty_dir, name):
        actual = runs[name].result()
        if name in QUERIES_WITH_SQL:
            assert_same_table(actual, run_sql(get_reference_sql(name), empty_dir))
        else:
            assert actual.num_rows == (5 if name == "approx_dimension_sizes" else 0)
