"""Persistent mapping of natural keys to surrogate IDs, with an ID counter per dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.types import StringType, StructField, StructType

from starloom.model import DIMENSIONS, REGISTRY_SCHEMA
from starloom.operators.joins import union_all
from starloom.operators.keys import (
    IdLookup,
    get_first_id_requests,
    allocate_member_ids,
    split_registered_keys,
)
from starloom.sinks.tables import MANY_LOADS, Table


class KeyRegistry:
    """Stores keys and counters as two partitions of one table, so a load writes both atomically.

    The counters cannot be derived from the keys, because blank emails also consume IDs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, partition_by=["part"])

    def create(self) -> KeyRegistry:
        """Create an empty registry if none exists."""
        self._table.create(
            StructType([*REGISTRY_SCHEMA, StructField("part", StringType())])
        )
        return self

    def keys(self, load: str | None = None) -> DataFrame:
        """Return ``dim_name``, ``natural_key`` and ``member_id`` for all keys, or one load's."""
        return self._table.read(load).where(col("part") == "keys").drop("part")

    def counters(self) -> DataFrame:
        """Return the ``last_id`` used for each ``dim_name``."""
        counters_df = self._table.read().where(col("part") == "counters")
        return counters_df.groupBy("dim_name").agg(F.max("member_id").alias("last_id"))

    def adopt(self, keys: DataFrame, counters: DataFrame) -> KeyRegistry:
        """Seed an empty registry from existing keys and counters. New IDs start above both."""
        if not self._table.loads():
            is_dimension = col("dim_name").isin(
                [dimension.name for dimension in DIMENSIONS]
            )
            last_ids_df = counters.select("dim_name", col("last_id").alias("member_id"))
            self._table.append(
                _parts(union_all([keys, last_ids_df]).where(is_dimension)), "adopted"
            )
        return self

    def replace(self, allocated_df: DataFrame) -> None:
        """Overwrite the registry with the IDs allocated by ``issue_ids``."""
        self._table.replace(_parts(allocated_df))

    def extend(
        self, raw_df: DataFrame, load: str, taken: DataFrame | None = None
    ) -> IdLookup:
        """Register new keys from raw sales, once per ``load``, and return all keys the sales use.

        ``taken`` optionally lists a ``last_id`` per ``dim_name`` in use outside the registry.
        """
        self._table.compact(beyond=MANY_LOADS)
        registered_df = None
        requests_df = get_first_id_requests(raw_df)
        counter_dfs = [] if taken is None else [taken]
        if self._table.loads():
            registered_df, requests_df = split_registered_keys(requests_df, self.keys())
            counter_dfs.append(self.counters())
        if self._table.holds(load):
            return IdLookup.measure(registered_df)
        new_ids = allocate_member_ids(requests_df, _get_max_ids(counter_dfs))
        self._table.append(_parts(new_ids.keys), load)
        return (
            new_ids
            if registered_df is None
            else IdLookup.measure(union_all([registered_df, new_ids.keys]))
        )


def _get_max_ids(counter_dfs: list[DataFrame]) -> dict[str, int]:
    if not counter_dfs:
        return {}
    return dict(
        union_all(counter_dfs)
        .groupBy("dim_name")
        .agg(_max_id_or_zero("last_id"))
        .collect()
    )


def _parts(ids_df: DataFrame) -> DataFrame:
    """Build the registry partitions: IDs with a natural key, and the maximum ID per dimension."""
    keys_df = ids_df.where(col("natural_key").isNotNull()).withColumn(
        "part", lit("keys")
    )
    counters_df = ids_df.groupBy("dim_name").agg(
        _max_id_or_zero("member_id").alias("member_id"), lit("counters").alias("part")
    )
    return union_all([keys_df, counters_df])


def _max_id_or_zero(column: str) -> Column:
    return greatest(F.max(column), lit(0))
