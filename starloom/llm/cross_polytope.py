"""Near-duplicate detection for embeddings, using cross-polytope LSH.

See Andoni et al., "Practical and optimal LSH for angular distance" (2015). A vector is rotated by
three rounds of random sign flips and a fast Hadamard transform, then hashed to the nearest signed
axis. Several such hashes form a bucket key. Each vector probes the nearest buckets in addition to
its home bucket. Colliding pairs are prefiltered on sign bits, then verified by exact cosine.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from starloom.llm.arrays import (
    from_list_array,
    mix64,
    offsets_to_parent_indices,
    to_binary,
    to_list_array,
    to_matrix,
)
from starloom.llm.graphs import connect_in_buckets
from starloom.llm.links import (
    DeduplicatedItems,
    components_to_cells,
    find_candidate_buckets,
)
from starloom.llm.tasks import Columns, map_groups
from starloom.operators.joins import lookup

# Shorter vectors are padded to this width, below which three rounds are a poor random rotation.
MIN_PADDED_WIDTH = 64

# The signs of 64 coordinates from each of two rotations that are independent of the bucket keys.
SIGN_BITS = 128

# Target bucket size for uniformly distributed vectors. Determines the number of hashes per key.
BUCKET_LOAD = 4

# Size (pairs x dimensions) of the simulation used to calibrate the number of hash tables.
CALIBRATION_CELLS = 1 << 18

SKETCH_TYPE = "struct<signs: binary, buckets: array<long>>"


@dataclass(frozen=True)
class CrossPolytopeJoin:
    """Find near-duplicate embeddings by cosine similarity.

    ``recall`` is the probability of finding a pair exactly at ``threshold``. Each vector is
    assigned to ``probes`` buckets per table, including its home bucket. Buckets with more than
    ``task_rows`` rows skip the prefilter and are compared exactly in tiles.
    """

    threshold: float = 0.95
    recall: float = 0.999
    probes: int = 4
    task_rows: int = 256

    def __post_init__(self) -> None:
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "threshold must be from 0.5 to 1, and recall between 0 and 1"
            )

    def components(self, embeddings: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``n_links``, ``component_id`` (its minimum member id) and ``kept``.

        An ``embedding`` that is null, empty or zero, or has a null or non-finite element, matches
        nothing. Embeddings of different lengths never match. Rows with a null id are dropped. Rows
        that share an id count as one vector, using one of their values.
        """
        rows = embeddings.select(
            col("vec_id").cast("long").alias("id"),
            col("embedding").alias("content"),
            (8 * F.size("embedding")).alias("bytes"),
        )
        size = rows.count()
        items = DeduplicatedItems.of(
            rows, lambda vectors: self._describe(vectors, size), SKETCH_TYPE
        )
        clusters = items.classes(
            self._cells(items.distinct), CosineSimilarity(self.threshold)
        )
        return clusters.select(
            col("id").alias("vec_id"),
            "n_links",
            col("class_id").alias("component_id"),
            (col("id") == col("class_id")).alias("kept"),
        )

    def _describe(self, vectors: pa.Array, size: int) -> Columns:
        lengths = vectors.value_lengths().fill_null(0).to_numpy()
        digests, sketches = [None] * len(vectors), []
        sketch_indices = np.full(len(vectors), -1)
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            unit_vectors = normalize_rows(vectors.take(rows))
            rows = rows[unit_vectors.any(axis=1)]
            unit_vectors = unit_vectors[unit_vectors.any(axis=1)]
            if len(rows):
                sketch_indices[rows] = sketch_indices.max() + 1 + np.arange(len(rows))
                sketches.append(
                    self._sketch(
                        unit_vectors, *_calibrate_lsh_params(self, length, size)
                    )
                )
            for row, unit_vector in zip(rows, unit_vectors):
                digests[row] = xxhash.xxh3_128_digest(unit_vector)
        if not sketches:
            return digests, [None] * len(vectors)
        return digests, pa.concat_arrays(sketches).take(
            pa.array(sketch_indices, mask=sketch_indices < 0)
        )

    def _sketch(
        self, unit_vectors: np.ndarray, num_hashes: int, num_tables: int
    ) -> pa.StructArray:
        buckets = np.hstack(
            [
                self.buckets(unit_vectors, table, num_hashes)
                for table in range(num_tables)
            ]
        )
        signs = np.hstack(
            [rotate(unit_vectors, (0, i))[:, :64] > 0 for i in range(SIGN_BITS // 64)]
        )
        bucket_lists = to_list_array(
            buckets.ravel(), np.arange(len(unit_vectors) + 1) * buckets.shape[1]
        )
        packed_signs = to_binary(np.packbits(signs, axis=1))
        return pa.StructArray.from_arrays(
            [packed_signs, bucket_lists], ["signs", "buckets"]
        )

    def buckets(
        self, unit_vectors: np.ndarray, table: int, num_hashes: int
    ) -> np.ndarray:
        """Return each vector's home bucket in a hash table, followed by its probe buckets.

        A probe replaces one hash with an alternative axis, preferring the axes with the smallest
        magnitude gap to the nearest axis.
        """
        codes, gaps = [], []
        for hash_index in range(num_hashes):
            rotated = rotate(unit_vectors, (table + 1, hash_index))
            axes = np.argsort(-np.abs(rotated), axis=1)[:, : self.probes]
            projections = np.take_along_axis(rotated, axes, axis=1)
            salt = xxhash.xxh3_64_intdigest(
                repr((unit_vectors.shape[1], table, hash_index))
            )
            codes.append(
                mix64(
                    (2 * axes + (projections < 0)).astype(np.uint64) ^ np.uint64(salt)
                )
            )
            gaps.append(np.abs(projections[:, :1]) - np.abs(projections[:, 1:]))
        home_keys = sum(code[:, :1] for code in codes)
        probe_keys = np.hstack(
            [home_keys - code[:, :1] + code[:, 1:] for code in codes]
        )
        nearest = np.argsort(np.hstack(gaps), axis=1)[:, : self.probes - 1]
        return np.hstack(
            [home_keys, np.take_along_axis(probe_keys, nearest, axis=1)]
        ).view(np.int64)

    def _most_flips(self) -> int:
        """Return the maximum sign-bit Hamming distance, using 10% of the false-negative budget."""
        flip_prob = math.acos(self.threshold) / math.pi
        counts = range(SIGN_BITS + 1)
        pmf = [
            math.comb(SIGN_BITS, n) * flip_prob**n * (1 - flip_prob) ** (SIGN_BITS - n)
            for n in counts
        ]
        return int(np.searchsorted(np.cumsum(pmf), 1 - (1 - self.recall) / 10))

    def _cells(self, vectors: DataFrame) -> DataFrame:
        max_hamming = self._most_flips()

        def prefilter(batch: pa.RecordBatch) -> Columns:
            signs = to_matrix(batch["signs"], np.uint64)
            is_home_bucket = batch["at_home"].to_numpy(zero_copy_only=False)

            def are_close(left: np.ndarray, right: np.ndarray) -> np.ndarray:
                hamming = np.bitwise_count(signs[left] ^ signs[right]).sum(axis=1)
                return (is_home_bucket[left] | is_home_bucket[right]) & (
                    hamming <= max_hamming
                )

            labels = connect_in_buckets(batch["bucket"].to_numpy(), are_close)
            return components_to_cells(batch["id"].to_numpy(), labels)

        entries = vectors.select(
            "id", "sketch.signs", posexplode("sketch.buckets").alias("place", "bucket")
        ).select(
            "bucket", "id", "signs", (col("place") % self.probes == 0).alias("at_home")
        )
        members = lookup(entries, find_candidate_buckets(entries), "bucket", "inner")
        is_large = col("size") > self.task_rows
        small_entries = members.where(~is_large).select(entries.columns)
        prefiltered = map_groups(
            small_entries, ["bucket"], prefilter, "cell long, id long"
        )
        return prefiltered.unionByName(members.where(is_large).select("cell", "id"))


@dataclass(frozen=True)
class CosineSimilarity:
    """Double-precision cosine similarity of equal-length vectors. Angular distance is a metric."""

    threshold: float

    def are_linked(
        self, vectors: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        unit_vectors = normalize_rows(vectors)
        lengths = vectors.value_lengths().to_numpy()
        same_length = lengths[left, None] == lengths[right]
        return same_length & (
            unit_vectors[left] @ unit_vectors[right].T >= self.threshold
        )

    def centre(self, vectors: pa.Array) -> bytes:
        """Return the mean direction as a serialized unit vector."""
        return normalize_rows(pa.array([normalize_rows(vectors).sum(axis=0)])).tobytes()

    def to_centre(self, vectors: pa.Array, centroid: bytes) -> np.ndarray:
        direction = np.frombuffer(centroid)
        cosines = np.zeros(len(vectors))
        if (same_length := vectors.value_lengths().to_numpy() == len(direction)).any():
            cosines[same_length] = (
                normalize_rows(vectors.filter(same_length)) @ direction
            )
        return cosines

    def halfway(self) -> float:
        return math.cos(math.acos(self.threshold) / 2)


@lru_cache(16)
def _calibrate_lsh_params(
    join: CrossPolytopeJoin, length: int, size: int
) -> tuple[int, int]:
    """Return the hashes per key for ``size`` vectors and the table count for the target recall.

    Collision probability depends only on the angle, so simulated pairs represent any dataset.
    """
    num_hashes = max(
        2, math.ceil(math.log(size / BUCKET_LOAD, 2 * _padded_width(length)))
    )
    num_pairs = max(CALIBRATION_CELLS // _padded_width(length), 256)
    width = _padded_width(length)
    left, orthogonal = np.random.default_rng(0).standard_normal(
        (2, num_pairs, width), np.float32
    )
    left /= np.linalg.norm(left, axis=1, keepdims=True)
    orthogonal -= left * (left * orthogonal).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    right = join.threshold * left + math.sqrt(1 - join.threshold**2) * orthogonal
    left_keys = join.buckets(left, 0, num_hashes)
    right_keys = join.buckets(right, 0, num_hashes)
    collisions = np.count_nonzero(
        ((left_keys == right_keys[:, :1]) | (right_keys == left_keys[:, :1])).any(
            axis=1
        )
    )
    collision_prob = max(collisions - math.sqrt(collisions), 1) / num_pairs
    return num_hashes, math.ceil(math.log(0.9 * (1 - join.recall), 1 - collision_prob))


def normalize_rows(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors into a zero-padded float64 matrix. Invalid vectors become zero rows."""
    values, offsets = from_list_array(vectors)
    rows = offsets_to_parent_indices(offsets)
    matrix = np.zeros((len(vectors), np.diff(offsets).max()))
    matrix[rows, np.arange(len(values)) - offsets[rows]] = values
    matrix[~np.isfinite(matrix).all(axis=1)] = 0
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))
    matrix = np.ldexp(matrix, -exponents)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def rotate(vectors: np.ndarray, seed: tuple[int, int]) -> np.ndarray:
    """Apply a pseudo-random rotation to each row in O(n log n) time."""
    width = _padded_width(vectors.shape[1])
    columns = np.zeros((width, len(vectors)), np.float32)
    columns[: vectors.shape[1]] = vectors.T
    for signs in np.random.default_rng(seed).choice([-1, 1], (3, width, 1)):
        columns *= (signs / math.sqrt(width)).astype(np.float32)
        for level in range(width.bit_length() - 1):
            halves = columns.reshape(1 << level, 2, -1)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return np.ascontiguousarray(columns.T)


def _padded_width(length: int) -> int:
    return max(MIN_PADDED_WIDTH, 1 << (length - 1).bit_length())
