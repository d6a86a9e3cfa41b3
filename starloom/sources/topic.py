"""The sales topic, backed by Kafka or by a folder that emulates it.

Every implementation returns the ``TOPIC_SCHEMA`` columns, with ``msg_offset`` assigned by the
topic. Live topics add the producer's ``HEADERS``, which are null if the producer sets none. A
message that is sent twice has two offsets, but the same run and send number.
"""

from __future__ import annotations

import json
import math
import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    get,
    greatest,
    lit,
    percentile_approx,
    pmod,
    raise_error,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from starloom.files import Folder
from starloom.functions.dates import epoch_micros, from_epoch_micros
from starloom.model import HEADERS, SENT_SCHEMA, TOPIC_SCHEMA
from starloom.operators.planning import (
    BATCH_BYTES_PER_CORE,
    get_batch_bytes,
    estimate_size_bytes,
    get_target_parallelism,
)
from starloom.scratch import stage

BATCH_MESSAGES_PER_CORE = 250_000

# Assumed message size, used to split a load into files before any message is serialized.
ESTIMATED_MESSAGE_BYTES = 500

# Minimum target file size when splitting only to give each core a file.
SMALL_FILE_BYTES = 1 << 20

# Require acks from all replicas and prevent retries from reordering messages.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.max.in.flight.requests.per.connection": "1",
}

# Cumulative message count per partition, stored with each load of a partitioned folder topic.
SIZES_FILE = "_sizes.json"

PARTITIONED_SCHEMA = (
    StructType([*SENT_SCHEMA])
    .add("partition_no", "integer")
    .add("partition_offset", "long")
)


class MessageSource(Protocol):
    """A readable topic. If ``is_partitioned``, offsets order messages only within a partition."""

    spark: SparkSession
    is_partitioned: bool

    def stream(self) -> DataFrame:
        """Stream all messages from the earliest offset in bounded micro-batches."""

    def stream_in_order(self, checkpoint: str) -> DataFrame:
        """Like ``stream``, but deliver the micro-batches in log order."""


class Topic(MessageSource, Protocol):
    def publish(self, messages: DataFrame, load: str) -> None:
        """Publish the messages of a named load in ``msg_offset`` order."""


@dataclass(frozen=True)
class FolderTopic:
    """A log of Parquet files to which each load is published atomically and idempotently.

    Producers must not write concurrently. A load keeps its offsets if they are past the end of the
    log; otherwise they are shifted to start there. File boundaries come from a first pass over only
    the offsets and keys, so those must be deterministic. Payloads are then shuffled only once.
    """

    spark: SparkSession
    path: str

    is_partitioned = False
    schema = SENT_SCHEMA

    def stream(self) -> DataFrame:
        return _stream_files(
            self.spark, self.path, self.schema, get_batch_bytes(self.spark)
        )

    def stream_in_order(self, checkpoint: str) -> DataFrame:
        return self.stream()

    def read(self) -> DataFrame:
        """Read all published messages as a batch DataFrame."""
        if not Folder(self.spark, self.path).exists():
            return self.spark.createDataFrame([], self.schema)
        return _read_files(self.spark, self.path, self.schema)

    def publish(self, messages: DataFrame, load: str) -> None:
        folder = Folder(self.spark, self.path)
        segments = [name for name in folder.names() if not name.startswith(("_", "."))]
        if load not in (name.partition("-")[2] for name in segments):
            prior_segments = [folder / name for name in segments]
            with folder.publishing(f"{len(segments):09d}-{load}") as staging_path:
                self._append(messages.to(SENT_SCHEMA), prior_segments, staging_path)

    def _append(
        self, messages: DataFrame, prior_segments: list[str], segment: str
    ) -> None:
        offset = col("msg_offset")
        offsets = stage(messages.select(offset))
        sorted_messages = (
            _repartition_by_file(messages, _compute_file_boundaries(offsets))
            .sortWithinPartitions(offset)
            .drop("_file")
        )
        segment_dfs = (
            _read_files(self.spark, path, self.schema)
            for path in reversed(prior_segments)
        )
        max_offsets = (df.agg(F.max(offset)).first()[0] for df in segment_dfs)
        if (
            last_offset := next(
                (value for value in max_offsets if value is not None), None
            )
        ) is not None:
            shift = offsets.agg(
                greatest(last_offset + 1 - F.min(offset), lit(0))
            ).first()[0]
            sorted_messages = sorted_messages.withColumn("msg_offset", offset + shift)
        _write_with_ordered_mtimes(sorted_messages, segment, compression="zstd")


@dataclass(frozen=True)
class PartitionedFolderTopic(FolderTopic):
    """A folder topic that hash-partitions messages by key.

    Each message gets a ``partition_no`` and a zero-based ``partition_offset`` in send order. Offset
    assignment and writes are spread across tasks, even for a partition with a hot key.
    """

    partitions: int = 8

    is_partitioned = True
    schema = PARTITIONED_SCHEMA

    def _append(
        self, messages: DataFrame, prior_segments: list[str], segment: str
    ) -> None:
        partition = pmod(xxhash64("msg_key"), lit(self.partitions)).cast("int")
        partitioned = messages.withColumn("partition_no", partition)
        partition_sizes = [0] * self.partitions
        if prior_segments:
            partition_sizes = json.loads(
                Folder(self.spark, prior_segments[-1]).read_text(SIZES_FILE)
            )
        if len(partition_sizes) != self.partitions:
            raise ValueError(
                f"{self.path} has {len(partition_sizes)} partitions, not {self.partitions}"
            )
        offsets = stage(partitioned.select("partition_no", "msg_offset"))
        boundaries = _compute_file_boundaries(offsets)
        group_keys = ["_file", "partition_no"]
        counts = (
            offsets.withColumn("_file", _find_file_index(boundaries))
            .groupBy(group_keys)
            .count()
        )
        running_count = F.sum("count").over(
            Window.partitionBy("partition_no").orderBy("_file")
        )
        start_offset = (
            lit(partition_sizes)[col("partition_no")] + running_count - col("count")
        )
        # Small enough to broadcast: one start offset per file and partition.
        start_offsets = broadcast(
            counts.select(*group_keys, start_offset.alias("_start"))
        )
        row_number = F.row_number().over(
            Window.partitionBy(group_keys).orderBy("msg_offset")
        )
        encoded_offset = _encode_offset(
            col("partition_offset"), col("partition_no"), self.partitions
        )
        with_offsets = (
            _repartition_by_file(partitioned, boundaries)
            .join(start_offsets, group_keys, "left")
            .withColumn("partition_offset", col("_start") + row_number - 1)
            .sortWithinPartitions(*group_keys, "msg_offset")
            .withColumn("msg_offset", encoded_offset)
        )
        _write_with_ordered_mtimes(
            with_offsets.select(self.schema.names), segment, compression="zstd"
        )
        for partition_no, count in offsets.groupBy("partition_no").count().collect():
            partition_sizes[partition_no] += count
        Folder(self.spark, segment).write_text(SIZES_FILE, json.dumps(partition_sizes))


@dataclass(frozen=True)
class ArchivedTopic:
    """A static Parquet table of messages, stored in any order and replayed in bounded batches.

    The first column of ``schema`` is the offset, regardless of its name. For ordered streaming,
    messages are sorted once into the job's checkpoint folder, reused on restart, and delivered in
    at least ``least_batches`` batches.
    """

    spark: SparkSession
    path: str
    schema: StructType = TOPIC_SCHEMA
    is_partitioned: bool = False
    least_batches: int = 1

    def read(self) -> DataFrame:
        return self._named(_read_files(self.spark, self.path, self.schema))

    def stream(self) -> DataFrame:
        # A file stream needs a glob pattern to accept a single file as well as a folder.
        parent, name = posixpath.split(self.path)
        pattern = posixpath.join(parent, f"{{{name}}}")
        return self._named(
            _stream_files(self.spark, pattern, self.schema, get_batch_bytes(self.spark))
        )

    def stream_in_order(self, checkpoint: str) -> DataFrame:
        archive = self.read()
        folder = Folder(self.spark, checkpoint)
        total_bytes = estimate_size_bytes(archive)
        max_batch_bytes = get_batch_bytes(self.spark)
        if not folder.exists("archive"):
            with folder.publishing("archive") as staging_path:
                num_files = _compute_file_count(
                    total_bytes,
                    _compute_target_file_bytes(
                        self.spark, total_bytes // self.least_batches + 1
                    ),
                )
                _write_ordered_files(
                    archive, staging_path, max(num_files, self.least_batches)
                )
        # Batches read whole files, so leave headroom to avoid an extra batch for the last few.
        max_batch_bytes = min(
            max_batch_bytes,
            int(folder.size("archive") / (self.least_batches - 0.5)) + 1,
        )
        return _stream_files(
            self.spark, folder / "archive", archive.schema, max_batch_bytes
        )

    def _named(self, messages: DataFrame) -> DataFrame:
        return messages.withColumnRenamed(self.schema[0].name, "msg_offset")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires ``spark-sql-kafka-0-10``; ``options`` are passed to the connector.

    Spark's Kafka writes are at-least-once. ``partitions`` is the maximum the topic will ever have:
    offset encoding depends on it, and a message from an out-of-range partition fails the stream.
    """

    spark: SparkSession
    bootstrap_servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    partitions: int = 1

    @property
    def is_partitioned(self) -> bool:
        return self.partitions > 1

    def stream(self) -> DataFrame:
        cores = self.spark.sparkContext.defaultParallelism
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "maxOffsetsPerTrigger": BATCH_MESSAGES_PER_CORE * cores,
            "minPartitions": cores,
            **self.options,
        }
        records = self.spark.readStream.format("kafka").options(**options).load()
        return from_kafka_records(records, self.partitions)

    def stream_in_order(self, checkpoint: str) -> DataFrame:
        return self.stream()

    def publish(self, messages: DataFrame, load: str) -> None:
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
            **PRODUCER_OPTIONS,
            **self.options,
        }
        to_kafka_records(messages).write.format("kafka").options(**options).save()


def open_topic(spark: SparkSession, address: str, partitions: int = 1) -> Topic:
    """Open a Kafka topic for ``kafka://host:port[,host:port]/name``, otherwise a folder topic."""
    if not address.startswith("kafka://"):
        if partitions > 1:
            return PartitionedFolderTopic(spark, address, partitions)
        return FolderTopic(spark, address)
    servers, _, name = address.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://host:port/topic, got {address!r}")
    return KafkaTopic(spark, servers, name, partitions=partitions)


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert topic rows to the Kafka connector's schema.

    Kafka preserves order only per producer, so each key is sent in order by a single task. The
    volume per task is bounded because publishers limit the size of each load.
    """
    headers = (
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in HEADERS.names
    )
    by_key = (
        messages.to(SENT_SCHEMA)
        .repartition("msg_key")
        .sortWithinPartitions("msg_offset")
    )
    return by_key.select(
        col("msg_key").cast("binary").alias("key"),
        col("msg_value").cast("binary").alias("value"),
        array(*headers).alias("headers"),
        timestamp_micros(epoch_micros("sent_at")).alias("timestamp"),
    )


def from_kafka_records(records: DataFrame, partitions: int = 1) -> DataFrame:
    """Convert Kafka connector records to topic rows."""

    def extract_header(header_field: StructField) -> Column:
        matches = F.filter("headers", lambda header: header["key"] == header_field.name)
        return (
            get(matches, 0)["value"]
            .cast("string")
            .try_cast(header_field.dataType)
            .alias(header_field.name)
        )

    return records.select(
        _encode_offset(col("offset"), col("partition"), partitions).alias("msg_offset"),
        from_epoch_micros(unix_micros("timestamp")).alias("sent_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        *map(extract_header, HEADERS),
    )


def _encode_offset(offset: Column, partition: Column, partitions: int) -> Column:
    partition_error = raise_error(
        f"the topic has more than the {partitions} partitions declared"
    )
    return when(partition < partitions, offset * partitions + partition).otherwise(
        partition_error
    )


def _compute_file_count(total_bytes: int, max_file_bytes: int) -> int:
    return max(math.ceil(total_bytes / min(max_file_bytes, BATCH_BYTES_PER_CORE)), 1)


def _compute_target_file_bytes(spark: SparkSession, backlog_bytes: int) -> int:
    """Size files so that a batch has one per core, since each is decoded by a single task."""
    batch_bytes = get_batch_bytes(spark)
    cores = spark.sparkContext.defaultParallelism
    return min(
        max(math.ceil(min(backlog_bytes, batch_bytes) / cores), SMALL_FILE_BYTES),
        batch_bytes,
    )


def _compute_file_boundaries(offsets: DataFrame) -> list[int]:
    """Return the highest ``msg_offset`` of each file in a load, excluding the last file."""
    total_bytes = offsets.count() * ESTIMATED_MESSAGE_BYTES
    num_files = _compute_file_count(
        total_bytes, _compute_target_file_bytes(offsets.sparkSession, total_bytes)
    )
    if num_files == 1:
        return []
    percentiles = [i / num_files for i in range(1, num_files)]
    boundaries = offsets.agg(
        percentile_approx("msg_offset", percentiles, 100 * num_files)
    ).first()[0]
    return sorted(set(boundaries or ()))


def _find_file_index(boundaries: Sequence[int]) -> Column:
    """Build a binary search expression that maps ``msg_offset`` to its file index."""

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"if(msg_offset > {boundaries[mid]}, {build_search_sql(mid + 1, high)}, {build_search_sql(low, mid)})"

    return expr(build_search_sql(0, len(boundaries)))


def _repartition_by_file(messages: DataFrame, boundaries: Sequence[int]) -> DataFrame:
    """Repartition messages so that the Spark partition ID equals their ``_file`` index."""
    with_file_index = messages.withColumn("_file", _find_file_index(boundaries))
    if boundaries:
        return with_file_index.repartitionById(len(boundaries) + 1, "_file")
    # Materialize first, or coalesce(1) would also run all upstream work in a single task.
    return stage(with_file_index).coalesce(1)


def _write_ordered_files(messages: DataFrame, path: str, num_files: int) -> None:
    """Write stored messages as sorted files, range-partitioned by offset."""
    partitioned = (
        messages.repartitionByRange(num_files, "msg_offset")
        if num_files > 1
        else messages.coalesce(1)
    )
    _write_with_ordered_mtimes(partitioned.sortWithinPartitions("msg_offset"), path)


def _write_with_ordered_mtimes(
    sorted_messages: DataFrame, path: str, compression: str | None = None
) -> None:
    """Write one file per task and set modification times so a file stream reads them in order."""
    sorted_messages.write.parquet(path, compression=compression)
    Folder(sorted_messages.sparkSession, path).date_in_name_order()


def _read_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def _stream_files(
    spark: SparkSession, path: str, schema: StructType, max_batch_bytes: int
) -> DataFrame:
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    # By default Spark ignores files more than a week older than the newest one.
    messages = reader.option("maxFileAge", "36500d").parquet(
        path, recursiveFileLookup=True
    )
    parallelism = get_target_parallelism(_read_files(spark, path, schema))
    return messages.repartition(parallelism) if parallelism else messages
