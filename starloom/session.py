"""Spark session setup and concurrent execution of independent jobs."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings do not affect results; the jobs can run on any session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One micro-batch has more distinct stages than fit in the default codegen cache (100 classes).
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JIT skips methods above this limit, which whole-stage codegen on 50 columns easily exceeds.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SETTINGS``. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("starloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently to make use of idle executor slots.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, inherit_job_group(task))
            for task in tasks
        ]
    return [future.result() for future in futures]
