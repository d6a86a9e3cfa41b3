"""Set intersections and connected components over the bounded number of rows in a single task."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

import numpy as np

from starloom.llm.arrays import offsets_to_parent_indices, find_run_offsets

Sets = tuple[np.ndarray, np.ndarray]

# Number of cells of the set-by-element incidence matrix held in memory at a time.
CHUNK_CELLS = 1 << 22


def merge_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along the given edges and return the new labels (minimum node ids)."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
    return labels


def connect_in_buckets(
    buckets: np.ndarray, are_close: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Label connected components by pairwise comparison within each run of equal ``buckets``.

    All buckets are processed together, in order of increasing distance between rows. Pairs that
    are already connected are skipped.
    """
    offsets = find_run_offsets(buckets)
    ends = offsets[1:][offsets_to_parent_indices(offsets)]
    labels = np.arange(len(buckets))
    left = np.arange(len(buckets))
    for gap in count(1):
        left = left[left + gap < ends[left]]
        if not len(left):
            return labels
        candidates = left[labels[left] != labels[left + gap]]
        matches = candidates[are_close(candidates, candidates + gap)]
        labels = merge_components(labels, matches, matches + gap)


def compute_intersection_sizes(
    sets: Sets, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes for the sets indexed by ``left`` and ``right``.

    Computed as a product of incidence matrices. Elements that occur in only one set are dropped
    first, so a set's intersection with itself may be undercounted.
    """
    elements, offsets = sets
    order = np.argsort(elements)
    frequencies = np.diff(find_run_offsets(elements[order]))
    rows = offsets_to_parent_indices(offsets)[order][
        np.repeat(frequencies > 1, frequencies)
    ]
    num_elements = np.count_nonzero(frequencies > 1)
    num_sets = len(offsets) - 1
    columns = np.repeat(np.arange(num_elements), frequencies[frequencies > 1])
    sizes = np.zeros((len(left), len(right)), np.int32)
    chunk_width = CHUNK_CELLS // num_sets + 1
    for start in range(0, num_elements, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros(
            (num_sets, min(chunk_width, num_elements - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        sizes += (incidence[left] @ incidence[right].T).astype(np.int32)
    return sizes
