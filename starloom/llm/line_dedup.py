"""Cross-document line deduplication using a sharded perfect hash index of all lines.

A line's key is the line with leading and trailing ASCII whitespace trimmed and A-Z lowercased. The
index has one slot for the 128-bit hash of each distinct key and uses about four bytes per key.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    pmod,
    struct,
    xxhash64,
)

from starloom.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_offsets,
    find_run_starts,
    to_list_array,
)
from starloom.llm.bits import BitVector
from starloom.llm.perfect_hash import PerfectHash
from starloom.llm.storage import TaskFolder
from starloom.llm.tasks import (
    Columns,
    map_chunks,
    broadcast_model,
    sanitized_text,
    with_computed_columns,
)
from starloom.operators.planning import get_shuffle_partitions
from starloom.scratch import new_scratch_path, stage

# Document counts are stored in one byte and saturate at this value.
MAX_DOC_COUNT = 255

RESULT_SCHEMA = "text string, n_lines long, n_dropped long"


@dataclass(frozen=True)
class HashedLines:
    """The lines of a batch of texts, with their key hashes.

    ``keyed`` holds the indices of lines whose key meets the minimum length. ``hashes`` holds the
    hashes of those keys.
    """

    lines: pa.Array
    offsets: np.ndarray
    keyed: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, min_chars: int) -> HashedLines:
        line_lists = pc.split_pattern(texts.cast(pa.string()), "\n")
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(line_lists.flatten()))
        keyed_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        key_bytes = (
            keys.take(keyed_indices).cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, key_bytes)), "<u8")
        offsets = lengths_to_offsets(line_lists.value_lengths().to_numpy())
        return cls(line_lists.flatten(), offsets, keyed_indices, hashes.reshape(-1, 2))

    def rows(self) -> np.ndarray:
        """Return the index of the text that contains each keyed line."""
        return offsets_to_parent_indices(self.offsets)[self.keyed]

    def without(self, drop_indices: np.ndarray) -> Columns:
        keep_mask = np.ones(len(self.lines), bool)
        keep_mask[drop_indices] = False
        offsets = lengths_to_offsets(keep_mask)[self.offsets]
        original_counts = np.diff(self.offsets)
        texts = pc.binary_join(
            to_list_array(self.lines.filter(keep_mask), offsets), "\n"
        )
        return texts, original_counts, original_counts - np.diff(offsets)


@dataclass(frozen=True)
class IndexShard:
    """One shard of the line index, storing a fingerprint and a document count per slot.

    Slots flagged in ``shared`` occur in multiple documents and also store their owner: the largest
    id among those documents.
    """

    perfect_hash: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    shared: BitVector
    owners: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, counts: np.ndarray, owners: np.ndarray
    ) -> IndexShard:
        perfect_hash = PerfectHash.of(hashes)
        order = np.argsort(perfect_hash.slots(hashes))
        counts = np.minimum(counts[order], MAX_DOC_COUNT).astype(np.uint8)
        is_shared = counts > 1
        fingerprints = _extract_fingerprints(hashes[order])
        return cls(
            perfect_hash,
            fingerprints,
            counts,
            BitVector.of(is_shared),
            owners[order][is_shared],
        )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        perfect_hash = self.perfect_hash
        arrays = self.fingerprints, self.counts, self.shared.words, self.owners
        np.savez(buffer, perfect_hash.bits.words, perfect_hash.offsets, *arrays)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> IndexShard:
        bits, offsets, fingerprints, counts, shared, owners = np.load(
            io.BytesIO(content)
        ).values()
        perfect_hash = PerfectHash(BitVector(bits), offsets)
        return cls(perfect_hash, fingerprints, counts, BitVector(shared), owners)

    def surplus(
        self, hashes: np.ndarray, doc_ids: np.ndarray, min_docs: int
    ) -> np.ndarray:
        """Return indices of lines in at least ``min_docs`` documents that another document owns."""
        slots = self.perfect_hash.slots(hashes)
        matches = np.flatnonzero(slots >= 0)
        matches = matches[
            self.fingerprints[slots[matches]] == _extract_fingerprints(hashes[matches])
        ]
        matches = matches[self.counts[slots[matches]] >= min_docs]
        return matches[
            self.owners[self.shared.rank(slots[matches])] != doc_ids[matches]
        ]


def _extract_fingerprints(hashes: np.ndarray) -> np.ndarray:
    return hashes[:, 1].astype(np.uint16)


def _assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    return hashes[:, 0].astype(np.int64) % num_shards


def _extract_hashes(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.column_stack([batch["high"].to_numpy(), batch["low"].to_numpy()]).view(
        np.uint64
    )


def _non_null_doc_id() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(-(2**63))).alias("doc_id")


@dataclass
class LineIndex:
    """A sharded, file-backed line index. Lookups are exact for lines in the indexed corpus.

    ``sizes`` holds each shard's size in bytes. A worker caches at most ``memory_bytes`` of shards.
    """

    folder: TaskFolder
    sizes: np.ndarray
    min_chars: int
    memory_bytes: int
    _loaded: dict[int, IndexShard] = field(default_factory=dict, init=False, repr=False)

    def _shard(self, shard_id: int) -> IndexShard:
        if shard_id not in self._loaded:
            if self.sizes[[shard_id, *self._loaded]].sum() > self.memory_bytes:
                self._loaded.clear()
            self._loaded[shard_id] = IndexShard.from_bytes(
                self.folder.read(f"shard-{shard_id}.npz")
            )
        return self._loaded[shard_id]

    def surplus(
        self, hashes: np.ndarray, doc_ids: np.ndarray, min_docs: int
    ) -> np.ndarray:
        """Return a boolean mask of the duplicate lines to drop."""
        shard_ids = _assign_shards(hashes, len(self.sizes))
        drop_mask = np.zeros(len(hashes), bool)
        order = np.argsort(shard_ids)
        for start, end in pairwise(find_run_offsets(shard_ids[order])):
            indices = order[start:end]
            shard_id = int(shard_ids[order[start]])
            if self.sizes[shard_id]:
                matches = self._shard(shard_id).surplus(
                    hashes[indices], doc_ids[indices], min_docs
                )
                drop_mask[indices[matches]] = True
        return drop_mask


def build_line_index(
    docs: DataFrame,
    path: str,
    min_chars: int = 20,
    keys_per_shard: int = 1 << 20,
    memory_bytes: int = 256 << 20,
) -> LineIndex:
    """Index every key of at least ``min_chars`` code points. Only hashes are shuffled."""
    folder = TaskFolder.new(docs.sparkSession, path)

    def hash_distinct_lines(batch: pa.RecordBatch) -> Columns:
        lines = HashedLines.of(batch["text"], min_chars)
        columns = np.vstack([lines.hashes.view(np.int64).T, lines.rows()])
        high, low, row_indices = columns[:, np.lexsort(columns)]
        run_starts = find_run_starts(high, low, row_indices)
        return (
            high[run_starts],
            low[run_starts],
            batch["doc_id"].take(row_indices[run_starts]),
        )

    def write_shard(keys: pa.Table) -> pa.Table:
        shard = IndexShard.of(
            _extract_hashes(keys), keys["count"].to_numpy(), keys["owner"].to_numpy()
        )
        shard_id = keys["shard"][0].as_py()
        with folder.create(f"shard-{shard_id}.npz") as stream:
            return pa.table(
                {"shard": [shard_id], "bytes": [stream.write(shard.to_bytes())]}
            )

    texts = docs.select(_non_null_doc_id(), sanitized_text())
    line_hashes = map_chunks(
        texts, hash_distinct_lines, "high long, low long, doc_id long"
    )
    if not texts.groupBy("doc_id").count().where("count > 1").isEmpty():
        # This extra shuffle of all hashes is only needed when there are duplicate doc_ids.
        line_hashes = line_hashes.distinct()
    aggregations = count("*").alias("count"), F.max("doc_id").alias("owner")
    keys = stage(line_hashes.groupBy("high", "low").agg(*aggregations))
    sizes = np.zeros(
        max(math.ceil(keys.count() / keys_per_shard), get_shuffle_partitions(docs)),
        np.int64,
    )
    keys_by_shard = keys.withColumn("shard", pmod("high", lit(len(sizes)))).groupBy(
        "shard"
    )
    for shard_id, size in keys_by_shard.applyInArrow(
        write_shard, "shard long, bytes long"
    ).collect():
        sizes[shard_id] = size
    return LineIndex(folder, sizes, min_chars, memory_bytes)


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 3, index: LineIndex | None = None
) -> DataFrame:
    """Remove repeated lines from ``text``, adding ``n_lines`` (original count) and ``n_dropped``.

    Lines whose key occurs in at least ``min_docs`` documents are dropped from all of them except
    the one with the largest ``doc_id``. If the index fits in worker memory, it is probed map-side.
    Otherwise the line hashes are shuffled by shard, with the same result.

    A null or empty text is treated as one empty line. Rows that share an id count as one document,
    and all rows with the owner's id keep the line. A null id is treated as the smallest id.
    """
    if not 2 <= min_docs <= MAX_DOC_COUNT:
        raise ValueError(f"min_docs must be from 2 to {MAX_DOC_COUNT}")
    index = index or build_line_index(docs, new_scratch_path(docs.sparkSession))
    probe = (
        _probe_map_side
        if index.sizes.sum() <= index.memory_bytes
        else _probe_with_shuffle
    )
    return probe(docs, index, min_docs)


def _probe_map_side(docs: DataFrame, index: LineIndex, min_docs: int) -> DataFrame:
    index_bc = broadcast_model(docs.sparkSession, index)

    def drop_lines(batch: pa.RecordBatch) -> Columns:
        lines = HashedLines.of(batch["text"], index_bc.value.min_chars)
        doc_ids = batch["doc_id"].to_numpy()[lines.rows()]
        return lines.without(
            lines.keyed[index_bc.value.surplus(lines.hashes, doc_ids, min_docs)]
        )

    return with_computed_columns(
        docs, [_non_null_doc_id(), sanitized_text()], drop_lines, RESULT_SCHEMA
    )


def _probe_with_shuffle(docs: DataFrame, index: LineIndex, min_docs: int) -> DataFrame:
    def build_probes(batch: pa.RecordBatch) -> Columns:
        lines = HashedLines.of(batch["text"], index.min_chars)
        row_indices = lines.rows()
        shard_ids = _assign_shards(lines.hashes, len(index.sizes))
        key_columns = batch.select(["doc_id", "version"]).take(row_indices).columns
        return (
            *key_columns,
            lines.keyed - lines.offsets[row_indices],
            shard_ids,
            *lines.hashes.view(np.int64).T,
        )

    def probe_index(batch: pa.RecordBatch) -> Columns:
        drop_mask = index.surplus(
            _extract_hashes(batch), batch["doc_id"].to_numpy(), min_docs
        )
        return batch.select(["doc_id", "version", "line_no"]).filter(drop_mask).columns

    def drop_lines(batch: pa.RecordBatch) -> Columns:
        lines = HashedLines.of(batch["text"], index.min_chars)
        line_nos, offsets = from_list_array(batch["dropped"])
        return lines.without(
            lines.offsets[offsets_to_parent_indices(offsets)] + line_nos
        )

    # The version (a hash of the text) distinguishes rows that share a doc_id.
    join_keys = ["doc_id", "version"]
    line_schema = "doc_id long, version long, line_no int"
    key_exprs = _non_null_doc_id(), xxhash64("text").alias("version")
    texts = docs.select(*key_exprs, sanitized_text())
    probes = map_chunks(
        texts, build_probes, f"{line_schema}, shard int, high long, low long"
    )
    # Rebalance so that a shard skewed by a very common line is split across several tasks.
    partitioned_probes = probes.hint("rebalance", "shard").sortWithinPartitions("shard")
    duplicate_lines = map_chunks(partitioned_probes, probe_index, line_schema)
    lines_to_drop = duplicate_lines.groupBy(*join_keys).agg(
        collect_set("line_no").alias("dropped")
    )
    joined = docs.select(struct("*").alias("row"), *key_exprs).join(
        lines_to_drop, join_keys, "left"
    )
    # Store the drop list in n_lines: that output column is overwritten anyway, so it cannot
    # collide with an input column the caller needs.
    annotated = joined.select(
        col("row").withField("n_lines", col("dropped")).alias("row")
    )
    inputs = [sanitized_text(), col("n_lines").alias("dropped")]
    return with_computed_columns(
        annotated.select("row.*"), inputs, drop_lines, RESULT_SCHEMA
    )
