"""Helpers for reading the optimiser's size estimates and tuning query plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

# Bytes of backlog to process per micro-batch or load. The setting overrides this for a session.
BATCH_BYTES_SETTING = "spark.starloom.batchBytes"
BATCH_BYTES_PER_CORE = 64 << 20


def get_batch_bytes(spark: SparkSession) -> int:
    default_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes)))


def get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jconf.autoBroadcastJoinThreshold()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions before adaptive execution coalesces small ones."""
    return df.sparkSession._jconf.numShufflePartitions()


def estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def get_target_parallelism(df: DataFrame) -> int | None:
    """Return the core count if a file-backed table has too few splits to use half the cores."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    estimated_splits = estimate_size_bytes(df) / spark._jconf.filesOpenCostInBytes()
    return num_cores if estimated_splits < num_cores / 2 else None


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores before costly parsing. Leave a large one as is."""
    num_partitions = get_target_parallelism(df)
    return df.repartition(num_partitions) if num_partitions else df


def select_with_pushdown_barrier(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select expensive columns so that a downstream filter does not recompute them.

    Predicate pushdown moves a filter below a projection by copying the projected expressions, but
    cannot move it below a generator.
    """
    return df.select(inline(array(struct(*columns))))
