"""A wavelet matrix: an id sequence stored as bit planes for access, rank and select queries.

See Claude, Navarro and Ordóñez, "The wavelet matrix" (2015). Plane 0 holds the most significant
bit of every symbol. Each later plane holds the next bit, after a stable sort by the previous bit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from starloom.llm.bits import BitVector

# Symbols processed per chunk, sized so the index arrays stay in the CPU cache.
STRIDE = 1 << 16


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of ``size`` ids, each encoded as its index in ``alphabet``.

    The alphabet lists the distinct ids by descending frequency. This reduces the number of planes
    and leaves the upper ones mostly zero, which compresses well.
    """

    size: int
    alphabet: np.ndarray
    planes: Sequence[BitVector]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols, planes = id_to_symbol[ids], []
        for bit in reversed(range(max(len(alphabet) - 1, 0).bit_length())):
            is_set = symbols & (1 << bit) != 0
            planes.append(BitVector.of(is_set))
            chunks = _stride_slices(len(ids))
            symbols = np.concatenate(
                [
                    symbols[chunk].compress(mask[chunk])
                    for mask in (~is_set, is_set)
                    for chunk in chunks
                ]
            )
        return cls(len(ids), alphabet.astype(np.uint32), planes)

    @cached_property
    def _zeros(self) -> list[int]:
        return [
            self.size - int(plane.rank(np.array([self.size]))[0])
            for plane in self.planes
        ]

    def _descend(
        self, level: int, positions: np.ndarray, bits: np.ndarray | bool
    ) -> np.ndarray:
        ones_before = self.planes[level].rank(positions)
        return np.where(bits, self._zeros[level] + ones_before, positions - ones_before)

    def _path(self, token: int) -> list[bool] | None:
        """Return the token's bit on each plane, or None if the token does not occur."""
        matches = np.flatnonzero(self.alphabet == token)
        if not len(matches):
            return None
        return [
            bool(matches[0] >> bit & 1) for bit in reversed(range(len(self.planes)))
        ]

    def _follow(self, path: Sequence[bool], positions: np.ndarray) -> np.ndarray:
        for level, bit in enumerate(path):
            positions = self._descend(level, positions, bit)
        return positions

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        symbols = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes):
            bits = plane.get(positions)
            symbols = 2 * symbols + bits
            positions = self._descend(level, positions, bits)
        return self.alphabet[symbols]

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of the token before each position."""
        if (path := self._path(token)) is None:
            return np.zeros(len(positions), np.int64)
        bounds = self._follow(path, np.append(0, positions))
        return bounds[1:] - bounds[0]

    def occurrences(self, token: int) -> np.ndarray:
        """Return the token's positions in ascending order, using select from the last plane up."""
        if (path := self._path(token)) is None:
            return np.zeros(0, np.int64)
        positions = np.arange(*self._follow(path, np.array([0, self.size])))
        for plane, num_zeros, bit in reversed(
            list(zip(self.planes, self._zeros, path))
        ):
            positions = plane.select(bit, positions - num_zeros * bit)
        return positions

    def decode(self) -> np.ndarray:
        """Decode all ids by inverting the sorts. Much faster than ``access`` on every position."""
        symbols = np.zeros(self.size, np.min_scalar_type(len(self.alphabet)))
        for bit, (plane, num_zeros) in enumerate(
            zip(self.planes[::-1], self._zeros[::-1])
        ):
            symbols[num_zeros:] |= 1 << bit
            is_set = plane.unpack(self.size)
            unsorted = np.empty_like(symbols)
            offset = 0
            for mask in (~is_set, is_set):
                for chunk in _stride_slices(self.size):
                    positions = np.flatnonzero(mask[chunk])
                    unsorted[chunk][positions] = symbols[
                        offset : offset + len(positions)
                    ]
                    offset += len(positions)
            symbols = unsorted
        return self.alphabet[symbols]


def _stride_slices(size: int) -> list[slice]:
    return [slice(start, start + STRIDE) for start in range(0, size, STRIDE)]
