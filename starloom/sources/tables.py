"""The input tables of a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.files import Folder
from starloom.model import (
    DIM_DATE,
    DIMENSIONS,
    FACT_SALES,
    RAW_SCHEMA,
    REGISTRY_SCHEMA,
    TOPIC_SCHEMA,
    Dimension,
    TableSpec,
)
from starloom.sinks.registry import KeyRegistry
from starloom.sinks.star import Star
from starloom.sources.topic import ArchivedTopic


@dataclass(frozen=True)
class InputTables:
    """Read-only access to the archived feeds and the star schema written by previous loads.

    If ``folder`` is the root of a ``Star``, its tables and key registry are read instead.
    """

    spark: SparkSession
    folder: str

    def raw_sales(self) -> DataFrame:
        """Read parsed CSV records with their source file name and row number."""
        return self._read("sale_rows", RAW_SCHEMA)

    def csv_files(self) -> DataFrame:
        """Read an archived landing folder, one row per file."""
        return self._read("csv_files", "file_name string, file_text string")

    def csv_arrivals(self) -> DataFrame:
        """Read files from later deliveries, each with its delivery number (``drop_no``)."""
        return self._read(
            "csv_arrivals", "file_name string, drop_no int, file_text string"
        )

    def messages(self) -> DataFrame:
        """Read the archived sales topic as a batch DataFrame."""
        return self._read("topic_messages", TOPIC_SCHEMA)

    def topic(self) -> ArchivedTopic:
        """Return the archived sales topic as a streaming source."""
        return ArchivedTopic(self.spark, f"{self.folder}/topic_messages.parquet")

    def partitioned_topic(self, least_batches: int = 1) -> ArchivedTopic:
        """Return a multi-partition topic archived in delivery order."""
        schema = StructType.fromDDL(
            "delivery_no bigint, sent_at timestamp_ntz, msg_key string, msg_value string, "
            "run_no bigint, send_no bigint"
        )
        path = f"{self.folder}/partitioned_messages.parquet"
        return ArchivedTopic(self.spark, path, schema, True, least_batches)

    def dimension(self, dimension: Dimension) -> DataFrame:
        return self._star_table(f"star_{dimension.name}", dimension.table)

    def dimensions(self) -> dict[Dimension, DataFrame]:
        return {dimension: self.dimension(dimension) for dimension in DIMENSIONS}

    def dates(self) -> DataFrame:
        return self._star_table("star_date", DIM_DATE)

    def fact(self) -> DataFrame:
        return self._star_table("star_fact", FACT_SALES)

    def star(self) -> dict[TableSpec, DataFrame]:
        dimensions = {
            dimension.table: df for dimension, df in self.dimensions().items()
        }
        return {**dimensions, DIM_DATE: self.dates(), FACT_SALES: self.fact()}

    def key_registry(self) -> DataFrame:
        if self._loaded_star:
            return KeyRegistry(self.spark, f"{self.folder}/registry").keys()
        return self._read("key_registry", REGISTRY_SCHEMA)

    def key_counters(self) -> DataFrame:
        if self._loaded_star:
            return KeyRegistry(self.spark, f"{self.folder}/registry").counters()
        return self._read("key_counters", "dim_name string, last_id bigint")

    @cached_property
    def _loaded_star(self) -> Star | None:
        is_star = Folder(self.spark, self.folder).exists(FACT_SALES.name)
        return Star(self.spark, self.folder) if is_star else None

    def _star_table(self, name: str, spec: TableSpec) -> DataFrame:
        if self._loaded_star:
            return self._loaded_star.tables()[spec].read().select(spec.column_names)
        return self._read(name, spec.schema())

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
