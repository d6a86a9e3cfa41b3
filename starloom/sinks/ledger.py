"""Track the files in each load to prevent duplicate ingestion and resume failed loads."""

from __future__ import annotations

import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

from starloom.functions.numbers import sum_or_zero
from starloom.operators.cleanse import ROW_COUNTS
from starloom.operators.joins import lookup
from starloom.operators.ordering import range_partition_rows, total
from starloom.scratch import stage, stage_partitioned
from starloom.sinks.tables import Table

# Estimated size of a sales row, used when file sizes are unavailable.
ESTIMATED_ROW_BYTES = 500


class FileLedger:
    """Records each load's files before its first write and marks them finished after its last.

    A retry therefore processes exactly the same files, even if new ones have arrived. When jobs
    share a ledger, each file is processed by only one of them.
    """

    def __init__(self, spark: SparkSession, path: str, job: str):
        self._job = job
        self._started = Table(spark, f"{path}/started")
        self._finished = Table(spark, f"{path}/finished")

    def pending(
        self,
        raw_df: DataFrame,
        files_df: DataFrame | None = None,
        load_bytes: int | None = None,
    ) -> Iterator[tuple[str, DataFrame]]:
        """Yield the name and rows of each pending load: any unfinished load first, then new ones.

        ``files_df`` optionally lists ``file_name`` and ``bytes`` for all source files of
        ``raw_df``, including those with no rows. New files are grouped in name order into batches
        of about ``load_bytes`` and never split, so batch boundaries do not affect IDs. Without
        ``files_df``, ``raw_df`` is treated as an unordered table and is partitioned once to avoid
        a full scan per load.
        """
        is_table = files_df is None
        loads = self._started.loads()
        files_df = stage(_estimate_file_sizes(raw_df) if is_table else files_df)
        for load in sorted(set(loads) - set(self._finished.loads())):
            if not load.endswith(self._job):
                raise ValueError(
                    f"the load {load} must be finished by the job that began it"
                )
            missing_file = (
                self._started.read(load)
                .join(files_df, "file_name", "left_anti")
                .first()
            )
            if missing_file:
                raise ValueError(
                    f"the unfinished load {load} needs the rows of {missing_file.file_name}"
                )
            yield load, self._rows_of(raw_df, files_df, load)
        new_files_df = (
            stage(files_df.join(self._started.read(), "file_name", "left_anti"))
            if loads
            else files_df
        )
        file_count, total_bytes = new_files_df.agg(
            count("*"), sum_or_zero("bytes")
        ).first()
        if load_bytes and total_bytes > load_bytes:
            batches_df = _assign_file_batches(new_files_df, load_bytes)
            if is_table:
                raw_df = stage_partitioned(
                    lookup(raw_df, batches_df, "file_name", "inner"), "_share"
                )
            for (batch_id,) in sorted(batches_df.select("_share").distinct().collect()):
                in_batch = col("_share") == batch_id
                load = self._start(batches_df.where(in_batch))
                load_df = (
                    raw_df.where(in_batch)
                    if is_table
                    else self._rows_of(raw_df, files_df, load)
                )
                yield load, load_df.drop("_share")
        elif not loads:
            yield self._start(new_files_df), raw_df
        elif file_count:
            load = self._start(new_files_df)
            yield load, self._rows_of(raw_df, files_df, load)

    def start_over(self, df: DataFrame) -> str:
        """Reset the load history, start a backfill of ``df`` and return its load name."""
        load = _generate_load_name(1, "backfill")
        self._started.replace(df.select("file_name").distinct(), load)
        return load

    def finish(self, file_counts_df: DataFrame, load: str) -> DataFrame:
        """Mark a load as finished with its per-file row counts, and return the stored counts."""
        counts_df = self._started.read(load).join(file_counts_df, "file_name", "left")
        is_first = self._started.loads() == [load]
        write = self._finished.replace if is_first else self._finished.append
        return write(counts_df.fillna(0, ROW_COUNTS), load).read(load)

    def done(self) -> DataFrame | None:
        """Return the per-file row counts of all finished loads, or None if there are none."""
        return self._finished.read() if self._finished.loads() else None

    def location(self, load: str) -> str:
        """Return the Parquet directory containing the row counts of a finished load."""
        return self._finished.location(load)

    def opened_at(self) -> int:
        """Return the first load's start time in nanoseconds, which identifies this ledger."""
        return int(self._started.loads()[0].split("-")[1], 16)

    def _start(self, files_df: DataFrame) -> str:
        load = _generate_load_name(len(self._started.loads()) + 1, self._job)
        self._started.append(files_df.select("file_name"), load)
        return load

    def _rows_of(self, raw_df: DataFrame, files_df: DataFrame, load: str) -> DataFrame:
        """Push down the load's file name range, joining only if the range includes other files."""
        load_files_df = self._started.read(load)
        file_name = col("file_name")
        file_count, min_name, max_name = load_files_df.agg(
            count("*"), F.min(file_name), F.max(file_name)
        ).first()
        in_range_df = raw_df.where(file_name.between(min_name, max_name))
        if files_df.where(file_name.between(min_name, max_name)).count() == file_count:
            return in_range_df
        return lookup(in_range_df, load_files_df, "file_name", "left_semi")


def _estimate_file_sizes(raw_df: DataFrame) -> DataFrame:
    return raw_df.groupBy("file_name").agg(
        (count("*") * ESTIMATED_ROW_BYTES).alias("bytes")
    )


def _assign_file_batches(files_df: DataFrame, load_bytes: int) -> DataFrame:
    """Assign each ``file_name`` a batch ID, ``_share``, based on cumulative file size."""
    cumulative_df = (
        range_partition_rows(files_df, ["file_name"])
        .with_preceding(before=total("bytes"))
        .rows()
    )
    return stage(
        cumulative_df.select(
            "file_name", floor(col("before") / load_bytes).alias("_share")
        )
    )


def _generate_load_name(load_number: int, job: str) -> str:
    """Generate a unique name to avoid collisions between ledgers that share a topic or table."""
    return f"{load_number:06d}-{time.time_ns():x}-{job}"
