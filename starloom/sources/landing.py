"""Read sales CSV files from a landing zone, parsing each file with its own header."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    get,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    nullif,
    posexplode,
    replace,
    reverse,
    size,
    transform,
    unix_micros,
    url_decode,
)

from starloom.files import Folder
from starloom.model import RAW_FIELDS, UNDECLARED
from starloom.operators.joins import lookup
from starloom.scratch import stage
from starloom.sources import csv_text

log = logging.getLogger(__name__)

# Case-sensitive glob matching the exporter's sales files.
SALES_FILES = "MOCK_DATA*.csv"

# Percent-encode what file systems reject in a name, and any '%' that would be read as an escape.
ESCAPES = {"\0": "%00", "/": "%2F", ":": "%3A", ".": "%2E", "%": "%25"}
NEEDS_ESCAPE = re.compile(r"[\0/:]|\A\.(?=\.?\Z)|%(?=00|2F|3A|2E|25)")


@dataclass(frozen=True)
class Landing:
    """Reads the files in ``folder`` that match ``pattern``.

    Files up to ``whole_file_bytes`` are parsed by the task that reads them, without a shuffle.
    Larger files are split across tasks like plain text. ``escaped_names`` indicates that file
    names on disk are escaped, as written by ``write_landing_files``.
    """

    folder: str
    pattern: str = SALES_FILES
    fields: Sequence[str] = RAW_FIELDS
    whole_file_bytes: int = 16 << 20
    escaped_names: bool = False

    def scan(self, spark: SparkSession) -> DataFrame:
        """Return one row per record with ``file_name``, 1-based ``row_no`` and the raw ``fields``.

        Empty fields are empty strings. Fields missing from the header or a short record are null.
        """
        records_df, _ = self.scan_recent(spark, done=None)
        return records_df.drop(UNDECLARED)

    def scan_recent(
        self, spark: SparkSession, done: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return records and a file listing covering at least every file not in ``done``.

        Files older than the oldest unprocessed file are not opened. The listing has ``file_name``
        and ``bytes``. The records hold any columns not in ``fields`` in the ``UNDECLARED`` map.
        """
        if not Folder(spark, self.folder).exists():
            log.warning("the landing folder %s does not exist", self.folder)
            empty_df = spark.createDataFrame(
                [], "file_name string, bytes long, content binary"
            )
            return self._from_texts(empty_df), empty_df.drop("content")
        files_df = spark.read.load(
            self.folder, "binaryFile", pathGlobFilter=self.pattern
        )
        should_read = lit(True) if done is None else self._is_recent(files_df, done)
        file_size = col("_metadata.file_size")
        is_small = file_size <= self.whole_file_bytes
        files_df = files_df.where(should_read)
        records_df = self._from_texts(
            files_df.where(is_small).select(self._file_name(), "content")
        )
        large_files_df = files_df.where(~is_small).select(self._file_name())
        if not large_files_df.isEmpty():
            lines_df = spark.read.text(
                self.folder, lineSep="\n", pathGlobFilter=self.pattern
            )
            parsed_df = self._from_lines(lines_df.where(should_read & ~is_small))
            # The second listing may include files that arrived after the first.
            records_df = records_df.unionByName(
                lookup(parsed_df, stage(large_files_df), "file_name", "left_semi")
            )
        return records_df, files_df.select(
            self._file_name(), file_size.alias("bytes")
        ).hint("rebalance")

    def arrivals(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame with the ``path`` of each incoming file."""
        schema = "path string, modificationTime timestamp, length long, content binary"
        # Moved files keep their modification time, and by default Spark skips those a week old.
        reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
        return reader.load(
            self.folder, "binaryFile", pathGlobFilter=self.pattern
        ).select("path")

    def _from_lines(self, lines_df: DataFrame) -> DataFrame:
        indexed_df = lines_df.select(
            self._file_name(),
            col("_metadata.file_size").alias("file_bytes"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("line_no"),
            col("value").alias("line"),
        )
        records_df = csv_text.assemble_records(
            stage(csv_text.assign_record_numbers(indexed_df))
        )
        headers_df = self._bind_header(
            records_df.where(col("row_no") == 0), col("record")
        )
        field_indexes_df = stage(headers_df.select("file_name", "places", "others"))
        return self._pick_fields(
            lookup(records_df.where(col("row_no") > 0), field_indexes_df, "file_name")
        )

    def _is_recent(self, files_df: DataFrame, done: DataFrame) -> Column:
        """Build a modification time predicate that matches at least every unprocessed file."""
        mtime = unix_micros("_metadata.file_modification_time")
        listing_df = files_df.select(self._file_name(), mtime.alias("modified"))
        min_mtime = (
            listing_df.join(done, "file_name", "left_anti")
            .agg(F.min("modified"))
            .first()[0]
        )
        return mtime >= lit(min_mtime).cast("long")

    def _file_name(self) -> Column:
        # Spark percent-encodes the name except for '+', which url_decode would turn into a space.
        name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
        for character, escape in ESCAPES.items() if self.escaped_names else ():
            name = replace(name, lit(escape), lit(character))
        return name.alias("file_name")

    def _from_texts(self, files_df: DataFrame) -> DataFrame:
        records = csv_text.split_records(col("content").cast("string"))
        split_df = files_df.select("file_name", records.alias("records"))
        exploded_df = self._bind_header(split_df, get("records", 0)).select(
            "file_name",
            "places",
            "others",
            posexplode(csv_text.filter_data_records(col("records"))).alias(
                "place", "record"
            ),
        )
        return self._pick_fields(
            exploded_df.withColumn("row_no", col("place").cast("long") + 1)
        )

    def _bind_header(self, files_df: DataFrame, header: Column) -> DataFrame:
        """Add the header indexes of declared (``places``) and undeclared (``others``) fields.

        If a column name is duplicated, its last occurrence is used.
        """
        headers_df = files_df.withColumn(
            "backwards", reverse(csv_text.split_fields(header))
        )

        def find_last_index(field: Column) -> Column:
            position_from_end = nullif(array_position("backwards", field), lit(0))
            return (size("backwards") - position_from_end).cast("int")

        fields = lit(list(self.fields))
        undeclared = reverse(array_except("backwards", fields))
        return headers_df.withColumns(
            {
                "places": transform(fields, find_last_index),
                "others": map_from_arrays(
                    undeclared, transform(undeclared, find_last_index)
                ),
            }
        )

    def _pick_fields(self, records_df: DataFrame) -> DataFrame:
        split_df = records_df.withColumn("cells", csv_text.split_fields(col("record")))
        field_exprs = (
            f"get(cells, places[{i}]) AS `{name}`" for i, name in enumerate(self.fields)
        )
        undeclared_expr = f"transform_values(others, (name, place) -> get(cells, place)) AS {UNDECLARED}"
        return split_df.selectExpr("file_name", "row_no", *field_exprs, undeclared_expr)


def restore_landing(files_df: DataFrame, folder: str) -> Landing:
    """Restore an archive of ``file_name`` and ``file_text`` rows to a new landing zone."""
    target = Folder(files_df.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.make()
    landing = Landing(folder, escaped_names=True)
    write_landing_files(files_df, landing)
    return landing


def write_landing_files(files_df: DataFrame, landing: Landing) -> None:
    """Write archived files to a restored landing zone, overwriting files with the same name.

    The writes run on the executors.
    """
    if not landing.escaped_names:
        raise ValueError(f"{landing.folder} is not a folder that restore_landing made")
    uri = Folder(files_df.sparkSession, landing.folder).uri()

    # Nested so that it is pickled by value and executors do not need this package installed.
    def write_files(batches):
        filesystem, root = fs.FileSystem.from_uri(
            quote(uri.replace("s3a:", "s3:", 1), safe=":/@")
        )
        for batch in batches:
            for name, text in zip(batch["file_name"].to_pylist(), batch["file_text"]):
                # Write then rename, so a failed or concurrent task leaves no partial file visible.
                temp_path = f"{root}/_draft-{uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as output:
                    output.write(text.as_buffer())
                escaped_name = NEEDS_ESCAPE.sub(lambda match: ESCAPES[match[0]], name)
                filesystem.move(temp_path, f"{root}/{escaped_name}")
        return iter(())

    archive_df = files_df.select("file_name", "file_text")
    archive_df.mapInArrow(write_files, "written int").write.format("noop").mode(
        "append"
    ).save()
