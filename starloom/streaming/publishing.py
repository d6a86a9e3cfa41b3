"""Publish sales files as they arrive. Files must appear atomically, for example via a rename.

The stream only detects new files. The publisher processes them in name order, in loads of bounded
size, and records what was sent in its own ledger, so nothing is published twice even if the stream
loses its checkpoint.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame

from starloom.model import RAW_SCHEMA
from starloom.plans.publish import Publisher
from starloom.sources.landing import Landing
from starloom.streaming.runner import StreamRun


def watch_landing(landing: Landing, publisher: Publisher, run: StreamRun) -> None:
    """Publish each CSV file that arrives in a landing folder under a name not seen before."""
    run.on_arrival(
        landing.arrivals(publisher.spark), lambda _: publisher.publish_folder(landing)
    )


def watch_raw_table(folder: str, publisher: Publisher, run: StreamRun) -> None:
    """Publish raw sales appended to a Parquet folder, processing each file's rows together."""
    spark = publisher.spark

    # Micro-batches lack column pruning and predicate pushdown, so re-read the files in batch mode.
    def publish_files(new_files: DataFrame) -> None:
        paths = [_uri_to_escaped_glob(uri) for (uri,) in new_files.distinct().collect()]
        publisher.publish(spark.read.schema(RAW_SCHEMA).parquet(*paths))

    stream = spark.readStream.schema(RAW_SCHEMA).parquet(
        folder, recursiveFileLookup=True
    )
    run.on_arrival(stream.select("_metadata.file_path"), publish_files)


def _uri_to_escaped_glob(uri: str) -> str:
    """Convert a file URI to a glob pattern that matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
