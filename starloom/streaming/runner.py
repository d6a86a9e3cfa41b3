"""Run streaming queries that apply each micro-batch to their target tables exactly once."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starloom.files import Folder
from starloom.scratch import cached, scratch_scope
from starloom.sources.topic import MessageSource

BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location and trigger of a streaming query.

    With an ``interval`` such as ``"30 seconds"``, the query runs until stopped. Without one, it
    processes the available data and returns; the next run resumes from the same ``checkpoint``.
    """

    checkpoint: str
    interval: str | None = None

    def for_each_batch(self, stream: DataFrame, handler: BatchHandler) -> None:
        """Call ``handler`` with each cached micro-batch and its load name.

        The load name is stable across retries and unique across checkpoints.
        """
        spark = stream.sparkSession

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            stream_id = json.loads(
                Folder(spark, self.checkpoint).read_text("metadata")
            )["id"]
            with scratch_scope(spark), cached(batch):
                handler(batch, f"{stream_id}-{batch_id:08d}")

        self._run(stream.writeStream.foreachBatch(process_batch))

    def on_arrival(
        self, stream: DataFrame, handler: Callable[[DataFrame], None]
    ) -> None:
        """Call ``handler`` with all new data, unevaluated, for jobs that size their own loads."""
        self._run(stream.writeStream.foreachBatch(lambda batch, _: handler(batch)))

    def append_to(self, stream: DataFrame, target: str) -> DataFrame:
        """Append a stream to a Parquet folder using Spark's file sink and return its contents."""
        self._run(stream.writeStream.format("parquet").option("path", target))
        return stream.sparkSession.read.schema(stream.schema).parquet(target)

    def _run(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def enforce_offset_order(topic: MessageSource, handler: BatchHandler) -> BatchHandler:
    """Wrap ``handler`` to fail on out-of-order batches within a run (unpartitioned topics only).

    File streams order files by modification time, which not every file system lets a writer set.
    """
    max_seen_offset = None

    def handle_in_order(batch: DataFrame, load: str) -> None:
        nonlocal max_seen_offset
        min_offset, max_offset = batch.agg(
            F.min("msg_offset"), F.max("msg_offset")
        ).first()
        if min_offset is not None:
            if max_seen_offset is not None and min_offset < max_seen_offset:
                raise ValueError(
                    f"offset {min_offset} was delivered after offset {max_seen_offset}"
                )
            max_seen_offset = max_offset
        handler(batch, load)

    return handler if topic.is_partitioned else handle_in_order
