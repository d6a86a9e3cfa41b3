"""Jaccard similarity and MinHash signatures over sets of hashed word n-grams (shingles)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from starloom.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_offsets,
    find_run_starts,
)
from starloom.llm.graphs import Sets, compute_intersection_sizes
from starloom.llm.words import TokenizedTexts

# Multiplier that makes shingle hashes order-sensitive. Any odd number with well-mixed bits works.
ORDER_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def build_shingle_sets(texts: pa.Array, width: int) -> Sets:
    """Return the sorted, distinct 64-bit hashes of each text's lowercased ``width``-word shingles.

    A shorter or empty text is padded to produce a single shingle.
    """
    words = TokenizedTexts.split(texts)
    lengths = np.diff(words.offsets)
    padding = np.maximum(width - lengths, 0)
    word_hashes = np.insert(
        words.caseless_hashes()[words.codes], words.offsets[1:].repeat(padding), 1
    )
    hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for shift in range(width):
        hashes *= ORDER_FACTOR
        hashes += word_hashes[shift : shift + len(hashes)]
    bounds = pairwise(lengths_to_offsets(lengths + padding))
    sorted_hashes = np.concatenate(
        [np.sort(hashes[start : end - width + 1]) for start, end in bounds]
    )
    offsets = lengths_to_offsets(lengths + padding - width + 1)
    run_starts = find_run_starts(sorted_hashes, offsets_to_parent_indices(offsets))
    return sorted_hashes[run_starts], np.searchsorted(run_starts, offsets)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Jaccard similarity on ``width``-word shingles. The distance (1 - similarity) is a metric."""

    threshold: float
    width: int

    def are_linked(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        sets = build_shingle_sets(texts, self.width)
        overlap = compute_intersection_sizes(sets, left, right)
        sizes = np.diff(sets[1])
        return overlap / (sizes[left, None] + sizes[right] - overlap) >= self.threshold

    def centre(self, texts: pa.Array) -> bytes:
        """Return the serialised centroid: the shingles found in more than half of the texts."""
        shingles = np.sort(build_shingle_sets(texts, self.width)[0])
        offsets = find_run_offsets(shingles)
        return shingles[offsets[:-1][2 * np.diff(offsets) > len(texts)]].tobytes()

    def to_centre(self, texts: pa.Array, centroid: bytes) -> np.ndarray:
        shingles, offsets = build_shingle_sets(texts, self.width)
        centroid_shingles = np.frombuffer(centroid, np.uint64)
        overlap = np.bincount(
            offsets_to_parent_indices(offsets), np.isin(shingles, centroid_shingles)
        )
        return overlap / (np.diff(offsets) + len(centroid_shingles) - overlap)

    def halfway(self) -> float:
        return (1 + self.threshold) / 2


def compute_minhash_signatures(sets: Sets, num_perm: int) -> np.ndarray:
    """Return the low 16 bits of each set's minimum hash under ``num_perm`` fixed permutations."""
    elements, offsets = sets
    hashes32 = (mix64(elements) >> 32).astype(np.uint32)
    permuted = np.empty(len(elements), np.uint32)
    signatures = np.empty((len(offsets) - 1, num_perm), np.uint16)
    for i, multiplier in enumerate(mix64(np.arange(num_perm)).astype(np.uint32) | 1):
        np.multiply(hashes32, multiplier, out=permuted)
        signatures[:, i] = np.minimum.reduceat(permuted, offsets[:-1])
    return signatures
