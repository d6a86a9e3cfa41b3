"""Parquet tables with atomic, exactly-once loads.

A table is a directory of versions, each an ordinary Parquet table partitioned by load::

    dim_store/_schema.json
    dim_store/v000007/load=2024-05-01/part-....parquet

Each load or version is written to a hidden path and then renamed, so a failed job exposes no
partial output and a retry can detect what was committed. As with Spark's streaming checkpoints,
this requires a file system with atomic renames and a single writer per table.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from starloom.files import Folder
from starloom.operators.joins import union_all

SCHEMA_FILE = "_schema.json"

# Manifest written by ``fold``, listing the loads from earlier versions that are still referenced.
CARRYOVER_FILE = "_carried"

# Number of superseded versions a running job retains for readers that are still using them.
RETAINED_VERSIONS = 3

# Load count above which a job compacts any of its own tables that it reads on every load.
MANY_LOADS = 500


class Table:
    """A table that supports appending named loads and full overwrites.

    The schema is set by ``create`` or by the first write. Later writes are matched to it by
    column name: extra columns are dropped, and missing columns are filled with nulls.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = list(partition_by)

    def exists(self) -> bool:
        return self._folder.exists(SCHEMA_FILE)

    def create(self, schema: StructType) -> Table:
        """Create the table if it does not exist."""
        if not self.exists():
            self._folder.make(_format_version_dir(0))
            self._folder.write_text(SCHEMA_FILE, schema.toNullable().json())
        return self

    @cached_property
    def schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self._folder.path}")
        return StructType.fromJson(json.loads(self._folder.read_text(SCHEMA_FILE)))

    def location(self, load: str | None = None) -> str:
        """Return the Parquet directory of the current version, or of one load within it."""
        return self._folder / self._entry(load)

    def plain_location(self) -> str | None:
        """Return a path or glob for reading the table as plain Parquet, if currently possible."""
        version = self._entry()
        return self._pattern(
            self._parts(version) if self._carried(version) else [version]
        )

    def loads(self) -> list[str]:
        """List the loads since the table was last replaced, sorted by name."""
        return self._loads_in(self._entry())

    def holds(self, load: str) -> bool:
        """Return whether the load has been applied, even if it has since been compacted."""
        paths = self._entry(load), f"{self._entry()}/_merged-{load}"
        return any(map(self._folder.exists, paths))

    def read(self, load: str | None = None) -> DataFrame:
        """Read a snapshot of the table or of one load. Later writes are not visible in it."""
        return self._scan(
            self.schema, self.location(load) if load else self.plain_location()
        )

    def append(self, rows: DataFrame, load: str) -> Table:
        """Append ``rows`` as ``load``, unless a load with that name has already been applied."""
        if not self.holds(load):
            self._add_load(self._conform(rows), load)
        return self

    def replace(self, rows: DataFrame, load: str = "all") -> Table:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        rows = self._conform(rows)
        with self._next_version() as staging_dir:
            rows.write.parquet(
                staging_dir / _format_load_partition(load),
                partitionBy=self._partition_by,
            )
        return self

    def compact(self, beyond: int = 1, sort_by: str | None = None) -> None:
        """Rewrite the table as a single load if it has more than ``beyond`` loads.

        The load names are retained until the next rewrite, so retries are still detected.
        ``sort_by`` enables file skipping for range filters on that column.
        """
        if len(self._parts(self._entry())) > beyond:
            self._rewrite(
                self.read().orderBy(sort_by) if sort_by else self.read(), carried=[]
            )

    def fold(self, beyond: int) -> None:
        """Incrementally compact an unpartitioned table if it has more than ``beyond`` loads.

        Unlike ``compact``, this leaves the largest load and any carried-over loads in place.
        """
        version = self._entry()
        load_paths = [
            f"{version}/{_format_load_partition(load)}"
            for load in self._loads_in(version)
        ]
        if len(load_paths) > beyond:
            *small_paths, largest_path = sorted(load_paths, key=self._folder.size)
            rows = self._scan(self._stored_schema(), self._pattern(small_paths))
            self._rewrite(rows, carried=[*self._carried(version), largest_path])

    def _rewrite(self, rows: DataFrame, carried: Sequence[str]) -> None:
        loads = self.loads()
        with self._next_version() as staging_dir:
            rows.write.parquet(
                staging_dir / _format_load_partition("all"),
                partitionBy=self._partition_by,
            )
            for load in loads:
                staging_dir.make(f"_merged-{load}")
            if carried:
                staging_dir.write_text(CARRYOVER_FILE, "\n".join(carried))

    @contextmanager
    def _next_version(self) -> Iterator[Folder]:
        version = self._version() + 1
        with self._folder.publishing(_format_version_dir(version)) as staging_path:
            yield Folder(self.spark, staging_path)
        retained = [
            _format_version_dir(version - age) for age in range(RETAINED_VERSIONS + 1)
        ]
        retained += [
            path.split("/")[0] for name in retained for path in self._carried(name)
        ]
        for name in set(self._versions()) - set(retained):
            self._folder.discard(name)

    def _carried(self, version: str) -> list[str]:
        manifest = f"{version}/{CARRYOVER_FILE}"
        return (
            self._folder.read_text(manifest).split()
            if self._folder.exists(manifest)
            else []
        )

    def _parts(self, version: str) -> list[str]:
        """List the directories of all loads in a version, including carried-over loads."""
        load_paths = (
            f"{version}/{_format_load_partition(load)}"
            for load in self._loads_in(version)
        )
        return [*self._carried(version), *load_paths]

    def _pattern(self, paths: Sequence[str]) -> str:
        return self._folder / (
            paths[0] if len(paths) == 1 else f"{{{','.join(paths)}}}"
        )

    def _stored_schema(self) -> StructType:
        return self.schema

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.to(self.create(rows.schema).schema)

    def _add_load(self, rows: DataFrame, load: str) -> None:
        with self._folder.publishing(self._entry(load)) as staging_path:
            rows.write.parquet(staging_path, partitionBy=self._partition_by)

    def _scan(self, schema: StructType, path: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path).drop("load")

    def _loads_in(self, version: str) -> list[str]:
        names = self._folder.names(version)
        return [
            name.removeprefix("load=") for name in names if name.startswith("load=")
        ]

    def _versions(self) -> list[str]:
        return [name for name in self._folder.names() if re.fullmatch(r"v\d+", name)]

    def _version(self) -> int:
        return max((int(name[1:]) for name in self._versions()), default=0)

    def _entry(self, load: str | None = None) -> str:
        version = _format_version_dir(self._version())
        return version if load is None else f"{version}/{_format_load_partition(load)}"


class MergeTable(Table):
    """A keyed table that supports upserts.

    ``merge_rows`` reduces existing and changed rows to one per key. It receives the table's columns
    plus a ``revision`` that is higher for later changes, and must accept its own output as input.

    Small tables are rewritten on every merge (copy-on-write). Large tables store only the changes
    (merge-on-read) until a rewrite is worthwhile, so merge cost scales with the size of the changes.
    """

    rewrite_below_bytes = 128 << 20
    max_pending_share = 0.5
    max_pending_loads = 100

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_rows: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path)
        self._merge_rows = merge_rows

    def plain_location(self) -> str | None:
        # Use the load's own directory, since changes may be written alongside it at any time.
        version = self._entry()
        paths = self._parts(version) or [version]
        return self._pattern(paths) if len(paths) == 1 else None

    def read(self, load: str | None = None) -> DataFrame:
        path = self.plain_location() if load is None else self.location(load)
        if path is None:
            return self._conform(self._merge_rows(self._revisions()))
        return self._scan(self.schema, path)

    def merge(self, changes_df: DataFrame, load: str) -> MergeTable:
        """Upsert ``changes_df`` (one row per key). Replaying the last load is a no-op."""
        if self.holds(load):
            return self
        if not self.loads():
            return self.replace(changes_df, load)
        self.fold(beyond=self.max_pending_loads)
        revision = lit(self._version() << 32 | len(self.loads())).cast("long")
        changes_df = self._conform(changes_df).withColumn("revision", revision)
        if self._is_rewrite_due():
            return self.replace(
                self._merge_rows(union_all([self._revisions(), changes_df])), load
            )
        self._add_load(changes_df, load)
        return self

    def _stored_schema(self) -> StructType:
        return StructType([*self.schema, StructField("revision", LongType())])

    def _revisions(self) -> DataFrame:
        """Read all stored rows. Rows from the last rewrite have no revision and rank as oldest."""
        return self._scan(self._stored_schema(), super().plain_location()).fillna(
            0, ["revision"]
        )

    def _is_rewrite_due(self) -> bool:
        *pending_sizes, base_size = sorted(
            map(self._folder.size, self._parts(self._entry()))
        )
        return (
            base_size < self.rewrite_below_bytes
            or sum(pending_sizes) > base_size * self.max_pending_share
        )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    return Table(rows.sparkSession, path, partition_by).replace(rows).read()


def _format_version_dir(version: int) -> str:
    return f"v{version:06d}"


def _format_load_partition(load: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9._-]+", load):
        raise ValueError(
            f"a load name has only letters, digits, '.', '_' and '-': {load!r}"
        )
    return f"load={load}"
