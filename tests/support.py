"""Helpers that build small inputs and compare results."""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from starloom.model import RAW_SCHEMA, TOPIC_SCHEMA

START_TIME = datetime(2024, 1, 1)

# Force large-scale query plans on small inputs, and use a time zone with a half-hour UTC offset.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.starloom.batchBytes": "50000",
    "spark.sql.session.timeZone": "America/St_Johns",
}


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def failing(target: object, method: str) -> Iterator[None]:
    """Patch a method to raise an error and assert that the block fails with it."""
    with mock.patch.object(target, method, side_effect=OSError("lost the disk")):
        with pytest.raises(Exception, match="lost the disk"):
            yield


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, folder: str) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in run_sql(sql, folder).columns)))


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.11g}")
    return tuple(map(_to_comparable, value)) if isinstance(value, list) else value


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, comparing doubles to 11 significant digits."""

    def to_multiset(rows: list[dict]) -> Counter:
        return Counter(
            tuple((n, _to_comparable(row[n])) for n in sorted(row)) for row in rows
        )

    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = sorted(actual_rows - expected_rows, key=repr)
    missing = sorted(expected_rows - actual_rows, key=repr)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus, {len(missing)} missing:\n{extra[:2]}\n{missing[:2]}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables have the same rows and the same column names, order and types."""

    def format_schema(table: pa.Table) -> str:
        return from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()

    assert format_schema(actual) == format_schema(
        expected
    ), f"{format_schema(actual)}\n{format_schema(expected)}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def make_arrow_table(rows: list, schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def raw_sales(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build raw sales numbered in the given order, in one file unless a row sets ``file_name``."""
    numbered_rows = [
        {"file_name": "a.csv", "row_no": n, **row}
        for n, row in enumerate(rows, start=1)
    ]
    return make_df(spark, numbered_rows, RAW_SCHEMA)


def make_message(
    offset: int, value: dict | str | None, minute: float = 0, key: str | None = "k"
) -> tuple:
    payload = json.dumps(value) if isinstance(value, dict) else value
    return offset, START_TIME + timedelta(minutes=minute), key, payload


def messages(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, list(rows), TOPIC_SCHEMA)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, nulls first, or as scalars if one column is requested."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected_df.collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows
