"""A bit vector with vectorized rank and select queries."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from starloom.llm.arrays import lengths_to_offsets

WORD = np.dtype("<u8")


def count_required_words(num_bits: int) -> int:
    """Count the words needed, with a spare bit so ``rank`` at the end needs no special case."""
    return num_bits // 64 + 1


@dataclass(frozen=True)
class BitVector:
    """A vector of fewer than 2**32 bits, packed into 64-bit words, least significant bit first."""

    words: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> BitVector:
        words = np.zeros(count_required_words(len(bits)), WORD)
        packed = np.packbits(bits, bitorder="little")
        words.view(np.uint8)[: len(packed)] = packed
        return cls(words)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.words))[:-1].astype(np.uint32)

    def unpack(self, num_bits: int) -> np.ndarray:
        return np.unpackbits(
            self.words.view(np.uint8), count=num_bits, bitorder="little"
        ).view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (self.words[positions >> 6] >> (positions & 63).astype(WORD)) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(WORD)) - np.uint64(1)
        rank_in_word = np.bitwise_count(self.words[positions >> 6] & mask)
        return self._ones_before[positions >> 6].astype(np.int64) + rank_in_word

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the nth ``bit`` (zero-based) for each n in ``ranks``."""
        prefix_counts = self._ones_before.astype(np.int64)
        if not bit:
            prefix_counts = 64 * np.arange(len(prefix_counts)) - prefix_counts
        word_indices = np.searchsorted(prefix_counts, ranks, side="right") - 1
        words = self.words[word_indices] if bit else ~self.words[word_indices]
        to_skip = ranks - prefix_counts[word_indices]
        positions = 64 * word_indices
        for width in (32, 16, 8, 4, 2, 1):
            low_popcount = np.bitwise_count(words & np.uint64(2**width - 1))
            in_high_half = to_skip >= low_popcount
            to_skip -= in_high_half * low_popcount
            positions += in_high_half * width
            words = np.where(in_high_half, words >> width, words)
        return positions
