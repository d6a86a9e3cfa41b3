"""The seven tables of the star schema, stored under one directory."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from starloom.model import DIM_DATE, DIMENSIONS, FACT_SALES, Dimension, TableSpec
from starloom.operators.dimensions import LOAD_COLUMNS, merge_members
from starloom.session import run_concurrently
from starloom.sinks.tables import MergeTable, Table

# Offset of the sale's source message; null for sales loaded from files.
FACT_LOAD_COLUMNS = (StructField("msg_offset", LongType()),)


class Star:
    """The star schema under ``path``. The constructor does no I/O; ``create`` sets up tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.dimensions = {
            dim: _open_dimension_table(spark, path, dim) for dim in DIMENSIONS
        }
        self.dates = Table(spark, f"{path}/{DIM_DATE.name}")
        self.fact = Table(spark, f"{path}/{FACT_SALES.name}")
        self.rejected_rows = Table(spark, f"{path}/quarantine/rows")
        self.refused_rows = Table(spark, f"{path}/quarantine/members")
        self.refused_offers = open_rejected_updates_table(spark, path)

    def tables(self) -> dict[TableSpec, Table]:
        dimensions = {
            dimension.table: table for dimension, table in self.dimensions.items()
        }
        return {**dimensions, DIM_DATE: self.dates, FACT_SALES: self.fact}

    def create(self, limits: bool = True) -> Star:
        """Create any missing tables, leaving existing tables and their data unchanged.

        If ``limits`` is false, new tables have no string length limits and accept any weight value
        in the feed.
        """
        for dimension, table in self.dimensions.items():
            table.create(StructType([*dimension.table.schema(limits), *LOAD_COLUMNS]))
        self.dates.create(DIM_DATE.schema(limits))
        self.fact.create(StructType([*FACT_SALES.schema(limits), *FACT_LOAD_COLUMNS]))
        return self

    def adopt(
        self,
        dimensions: Mapping[Dimension, DataFrame] | None = None,
        dates: DataFrame | None = None,
        fact: DataFrame | None = None,
    ) -> Star:
        """Seed tables that have no loads yet from an existing star schema, without validation."""
        copies = [(self.dimensions[dim], df) for dim, df in (dimensions or {}).items()]
        copies += [(self.dates, dates), (self.fact, fact)]
        run_concurrently(
            self.spark,
            (
                partial(table.append, df, "adopted")
                for table, df in copies
                if df is not None and not table.loads()
            ),
        )
        return self

    def read_dimensions(self) -> dict[Dimension, DataFrame]:
        return {dimension: table.read() for dimension, table in self.dimensions.items()}


def _open_dimension_table(
    spark: SparkSession, star_path: str, dimension: Dimension
) -> MergeTable:
    merge_rows = partial(merge_members, dimension=dimension)
    return MergeTable(spark, f"{star_path}/{dimension.table.name}", merge_rows)


def open_rejected_updates_table(spark: SparkSession, star_path: str) -> MergeTable:
    """Open the quarantine table for updates that violate a limit. Replays are deduplicated."""
    return MergeTable(
        spark,
        f"{star_path}/quarantine/offers",
        lambda updates_df: updates_df.dropDuplicates(["msg_offset", "dim_name"]),
    )
