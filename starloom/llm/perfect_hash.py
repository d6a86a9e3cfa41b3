"""A minimal perfect hash function for 128-bit keys, using about three bits per key.

See Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017). Keys
are hashed into one bit array per level. Keys that do not collide set their bit, and colliding keys
are rehashed into the next, smaller level. A key's slot is the rank of its bit.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from starloom.llm.arrays import mix64, lengths_to_offsets
from starloom.llm.bits import BitVector

# Bits allocated in a level for each key hashed into it.
SLOTS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash over rows of two uint64s. ``offsets`` splits ``bits`` into levels."""

    bits: BitVector
    offsets: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build a hash that maps distinct ``keys`` to consecutive slots starting at 0."""
        levels = [np.zeros(0, bool)]
        while len(keys):
            size = SLOTS_PER_KEY * len(keys)
            positions = _hash_to_slots(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
            if not levels[-1].any() and len(np.unique(keys, axis=0)) < len(keys):
                raise ValueError("the keys of a perfect hash must be distinct")
        sizes = np.array([len(level) for level in levels[1:]], np.int64)
        return cls(BitVector.of(np.concatenate(levels)), lengths_to_offsets(sizes))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to either -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, end) in enumerate(pairwise(self.offsets), start=1):
            if not len(pending):
                break
            positions = start + _hash_to_slots(keys[pending], level, end - start)
            is_set = self.bits.get(positions)
            slots[pending[is_set]] = self.bits.rank(positions[is_set])
            pending = pending[~is_set]
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        mix64(mix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1]) % np.uint64(size)
    ).astype(np.int64)
