"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from starloom.files import Folder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)

# Maximum rows per ``stage_partitioned`` file, so that many tasks can read one partition at once.
PART_FILE_ROWS = 25_000

# A task writes up to this many partitions concurrently before it falls back to sorting its rows.
MAX_CONCURRENT_WRITERS = 16
MAX_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_concurrent_writers_lock = threading.Lock()


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root, for runs with no explicit output path."""
    return f"{get_shared_root(spark)}/{_generate_unique_name(purpose)}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet on shared storage and read the result back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, it also
    allows downstream column pruning and gives the planner accurate size statistics. The files are
    retained until the enclosing ``scratch_scope`` exits or, without one, the application ends.
    """
    return rows.sparkSession.read.schema(rows.schema).parquet(stage_to_path(rows))


def stage_partitioned(rows: DataFrame, partition_col: str) -> DataFrame:
    """Like ``stage``, but partition by ``partition_col`` to enable partition pruning."""
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession)
    with _concurrent_writers_lock:
        previous_limit = spark.conf.get(MAX_CONCURRENT_WRITERS_SETTING)
        spark.conf.set(MAX_CONCURRENT_WRITERS_SETTING, MAX_CONCURRENT_WRITERS)
        try:
            rows.write.option("maxRecordsPerFile", PART_FILE_ROWS).parquet(
                path, partitionBy=partition_col
            )
        finally:
            spark.conf.set(MAX_CONCURRENT_WRITERS_SETTING, previous_limit)
    return spark.read.schema(rows.schema).parquet(path)


def stage_to_path(rows: DataFrame) -> str:
    """Like ``stage``, but return the directory path."""
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return path


def new_scratch_path(spark: SparkSession, lasting: bool = False) -> str:
    """Return a unique path, cleaned up like staged data or, if ``lasting``, at application exit."""
    scope = None if lasting else _scope.get()
    return f"{scope or _get_app_scratch_root(spark)}/{uuid.uuid4().hex}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged in the block on exit, so that it does not accumulate in streaming jobs."""
    root = Folder(spark, get_shared_root(spark))
    name = _generate_unique_name("scratch")
    root.make(name)
    token = _scope.set(root / name)
    try:
        yield
    finally:
        _scope.reset(token)
        root.discard(name)


@cache
def _get_app_scratch_root(spark: SparkSession) -> str:
    root = Folder(spark, get_shared_root(spark))
    name = _generate_unique_name("scratch")
    root.make(name)
    root.discard_at_exit(name)
    return root / name


def _generate_unique_name(purpose: str) -> str:
    return f"starloom-{purpose}-{uuid.uuid4().hex}"
