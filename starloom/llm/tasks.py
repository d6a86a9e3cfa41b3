"""Helpers for running NumPy and Arrow code on size-bounded chunks inside Spark tasks."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.llm.arrays import find_run_starts
from starloom.llm.storage import TaskFolder
from starloom.scratch import new_scratch_path

T = TypeVar("T")

# Intermediate arrays take roughly 20x the memory of the input text.
MAX_CHUNK_BYTES = 4 << 20

# Output columns in schema order, as Arrow arrays, NumPy arrays or lists.
Columns = Sequence[Sequence]


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def broadcast_model(spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast a dataclass without its caches. Each worker reuses its own caches across tasks."""
    return spark.sparkContext.broadcast(replace(model))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``func`` once per partition with an iterator over that partition's chunks."""
    _ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(_split_into_chunks(batches)):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df``."""
    return map_partitions(df, lambda chunks: map(func, chunks), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the integer ``keys``, then ``id``.

    Unlike ``applyInArrow``, one call handles many small groups. The caller must bound group size.
    """

    def process_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = None
        for chunk in chunks:
            buffer = chunk if buffer is None else pa.concat_batches([buffer, chunk])
            last_group_start = find_run_starts(
                *(buffer[key].to_numpy() for key in keys)
            )[-1]
            if last_group_start:
                yield func(buffer[:last_group_start])
                buffer = buffer[last_group_start:]
        if buffer is not None:
            yield func(buffer)

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys, "id"),
        process_partition,
        schema,
    )


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[Column],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Add columns computed by ``func`` from the named ``input_cols``, one value per input row.

    Only the input columns are transferred from the JVM to Python.
    """
    _ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_columns(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in _split_into_chunks(map(pa.RecordBatch.from_struct_array, structs)):
            yield _to_record_batch(func(chunk), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so the optimiser does not duplicate it in a downstream filter.
    result = compute_columns.asNondeterministic()(struct(*input_cols))
    temp_col = f"_{uuid.uuid4().hex}"
    output_cols = {field: col(temp_col)[field] for field in spark_schema.names}
    return df.withColumn(temp_col, result).withColumns(output_cols).drop(temp_col)


def _split_into_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.nbytes > MAX_CHUNK_BYTES and len(batch) > 1:
            yield from _split_into_chunks(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            )
        elif len(batch):
            yield batch


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        _to_arrow_array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _to_arrow_array(column: Sequence, dtype: pa.DataType) -> pa.Array:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return (
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
    )


@cache
def _ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so they do not need it installed."""
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(files("starloom"), "starloom"):
            archive.writestr(name, source.read_bytes())
    folder = TaskFolder.at(spark, new_scratch_path(spark, lasting=True))
    name = uuid.uuid4().hex
    with folder.create(f"starloom-{name}.zip") as stream:
        stream.write(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(folder / f"starloom-{name}.zip")


def _iter_source_files(
    package: Traversable, path: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry
