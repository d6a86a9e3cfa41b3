"""WARC archives compressed with a shared Zstandard dictionary, one frame per record.

Files follow "Zstandard Compression for WARC Files": the dictionary comes first, in a skippable
frame, so any record can be read using only the dictionary and its own frame.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache
from itertools import batched, chain
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    replace,
    sha2,
    substring,
    unhex,
    url_decode,
    when,
    xxhash64,
)

from starloom.llm.bounded import sample
from starloom.llm.storage import TaskFolder
from starloom.llm.tasks import Columns, map_partitions
from starloom.operators.joins import lookup
from starloom.scratch import stage

# The dictionary's skippable frame starts with this magic number and the dictionary length.
DICTIONARY_MAGIC = 0x184D2A5D
FRAME_HEADER = struct.Struct("<II")

SUFFIX = ".warc.zst"
INDEX = "index"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")

# Payload prefix size for dictionary training. Beyond it, a frame can back-reference its own data.
SAMPLE_BYTES = 16 << 10

RECORDS_PER_BATCH = 128
RECORD_SCHEMA = (
    "record_type string, record_id string, refers_to string, page_id long, url string, "
    "date string, payload_digest string, payload binary"
)


def write_warc(
    pages: DataFrame,
    path: str,
    min_dedup_bytes: int = 1000,
    captured_at: datetime | None = None,
    sample_records: int = 1000,
    dictionary_bytes: int = 112 << 10,
    compression_level: int = 3,
) -> WarcArchive:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new folder, one file per task.

    Identical payloads of at least ``min_dedup_bytes`` are deduplicated: the largest ``page_id``
    gets the response record and the others get revisit records. The dictionary is trained on at
    most ``sample_records`` records, and is omitted if there are too few to train one.

    Null html becomes an empty payload. A null or empty url is written as ``about:blank``, and
    spaces and control characters in a url are percent-encoded. Null ids sort first. Duplicate
    rows produce duplicate records.
    """
    folder = TaskFolder.new(pages.sparkSession, path)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    )
    dictionary = _train_dictionary(captures, date, sample_records, dictionary_bytes)
    dictionary_frame = (
        FRAME_HEADER.pack(DICTIONARY_MAGIC, len(dictionary)) + dictionary
        if dictionary
        else b""
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():06}{SUFFIX}"
        compress = zstandard.ZstdCompressor(
            compression_level,
            zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
        ).compress
        with folder.create(file_name) as stream:
            stream.write(dictionary_frame)
            for batch in chain([first_batch], batches):
                offsets, lengths = [], []
                for capture in batch.to_pylist():
                    offsets.append(stream.tell())
                    lengths.append(
                        stream.write(compress(_serialize_record(date, **capture)))
                    )
                yield batch["page_id"], batch["url"], [file_name] * len(
                    batch
                ), offsets, lengths

    schema = "page_id long, url string, file string, offset long, length long"
    index = map_partitions(
        _with_originals(captures, min_dedup_bytes), write_partition, schema
    )
    index.write.parquet(folder / INDEX)
    return WarcArchive(pages.sparkSession, path)


def _with_originals(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original``: the id and url of the page a revisit refers to, or null for a response."""
    page = F.struct("page_id", "url")
    hashed = captures.withColumn("hash", unhex(sha2("payload", 256)))
    payload_groups = (
        hashed.where(F.length("payload") >= min_bytes)
        .groupBy("hash")
        .agg(F.max(page).alias("original"), count("*").alias("copies"))
    )
    joined = lookup(hashed, stage(payload_groups.where(col("copies") > 1)), "hash")
    original = when(~page.eqNullSafe(col("original")), col("original"))
    return joined.select(*captures.columns, original.alias("original"))


def _train_dictionary(
    captures: DataFrame, date: str, sample_records: int, dictionary_bytes: int
) -> bytes:
    truncated = captures.withColumn("payload", substring("payload", 1, SAMPLE_BYTES))
    sampled_rows = sample(
        truncated, xxhash64("page_id", "url"), sample_records
    ).collect()
    samples = [
        _serialize_record(date, row.page_id, row.url, bytes(row.payload))
        for row in sampled_rows
    ]
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, samples, k=256, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None = None,
) -> bytes:
    digest = _compute_digest(payload)
    block = HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(url),
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _compute_digest(block),
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _build_record_id(digest, **original),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _compute_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _build_record_id(digest: str, page_id: int | None, url: str | None) -> str:
    """Build a deterministic id, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page_id, url, digest))).urn}>"


def _format_target_uri(url: str | None) -> str:
    return UNSAFE_HEADER_CHARS.sub(
        lambda match: f"%{ord(match[0]):02X}", url or "about:blank"
    )


class WarcArchive:
    """Reader for a folder of ``.warc.zst`` files. Records follow ``RECORD_SCHEMA``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = TaskFolder.at(spark, path)

    def index(self) -> DataFrame:
        """Return each ``page_id`` and ``url`` with its frame's ``file``, ``offset`` and ``length``."""
        return self.spark.read.parquet(self.folder / INDEX)

    def records(self) -> DataFrame:
        """Return all records, streamed from the files. Revisit records have a null ``payload``."""
        folder = self.folder

        def scan_file(name: str) -> Iterator[tuple]:
            with folder.open(name) as stream:
                decompressed = _load_decompressor(stream).stream_reader(
                    stream, read_across_frames=True
                )
                yield from _parse_records(io.BufferedReader(decompressed))

        def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            file_names = (
                name for batch in batches for name in batch["file"].to_pylist()
            )
            return _to_column_batches(chain.from_iterable(map(scan_file, file_names)))

        files = self.spark.read.load(
            folder.uri, "binaryFile", pathGlobFilter=f"*{SUFFIX}"
        )
        name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
        return map_partitions(
            files.select(name.alias("file")), read_partition, RECORD_SCHEMA
        )

    def fetch(self, entries: DataFrame) -> DataFrame:
        """Fetch the records for the given index entries without scanning entire files."""
        folder = self.folder

        def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            @lru_cache(1)
            def open_file(
                name: str,
            ) -> tuple[pa.NativeFile, zstandard.ZstdDecompressor]:
                stream = folder.open(name)
                return stream, _load_decompressor(stream)

            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                stream, decompressor = open_file(entry["file"])
                frame = stream.read_at(entry["length"], entry["offset"])
                yield from _parse_records(io.BytesIO(decompressor.decompress(frame)))

        frames = entries.select("file", "offset", "length").sortWithinPartitions(
            "file", "offset"
        )
        return map_partitions(
            frames,
            lambda batches: _to_column_batches(read_frames(batches)),
            RECORD_SCHEMA,
        )


def _to_column_batches(records: Iterator[tuple]) -> Iterator[Columns]:
    return (list(zip(*batch)) for batch in batched(records, RECORDS_PER_BATCH))


def _load_decompressor(stream: pa.NativeFile) -> zstandard.ZstdDecompressor:
    """Read the file's dictionary if it has one, and leave the stream at the first record."""
    magic, length = FRAME_HEADER.unpack(
        stream.read(FRAME_HEADER.size).ljust(FRAME_HEADER.size)
    )
    if magic != DICTIONARY_MAGIC:
        stream.seek(0)
        return zstandard.ZstdDecompressor()
    dictionary = stream.read(length)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _parse_records(stream: BinaryIO) -> Iterator[tuple]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.partition(b":")
            fields[name.decode().lower()] = value.strip().decode()
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = block.partition(b"\r\n\r\n")[2] if is_http else block
        yield (
            fields["warc-type"],
            fields["warc-record-id"],
            fields.get("warc-refers-to"),
            int(fields["page-id"]) if "page-id" in fields else None,
            fields.get("warc-target-uri"),
            fields["warc-date"],
            fields.get("warc-payload-digest"),
            None if fields["warc-type"] == "revisit" else payload,
        )
