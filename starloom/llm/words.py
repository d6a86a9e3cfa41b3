"""Dictionary-encoded word sequences, so expensive operations run once per distinct word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starloom.llm.arrays import lengths_to_offsets, to_list_array


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts: text ``i`` is ``distinct.take(codes[offsets[i]:offsets[i + 1]])``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace, dropping empty tokens."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten()
        offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        if is_nonempty.all():
            return cls.of(words, offsets)
        return cls.of(
            words.filter(is_nonempty), lengths_to_offsets(is_nonempty)[offsets]
        )

    def counts(self) -> np.ndarray:
        """Count the occurrences of each distinct word."""
        return np.bincount(self.codes, minlength=len(self.distinct))

    def caseless_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word after lowercasing."""
        lowercased = (
            pc.utf8_lower(self.distinct)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, lowercased), np.uint64, len(lowercased)
        )

    def expand(self, values_per_word: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct word, concatenate the lists of the words in each text."""
        expanded = values_per_word.take(self.codes)
        return to_list_array(expanded.values, expanded.offsets.to_numpy()[self.offsets])


class WordCache:
    """Caches per-word results of ``compute`` across batches, with bounded memory use."""

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], capacity_bytes: int = 48 << 20
    ):
        self._compute = compute
        self._capacity_bytes = capacity_bytes
        self._words = pa.array([], pa.string())
        self._values = compute([])

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        # Evict the newer half, since frequent words tend to be cached early.
        while (
            len(self._words)
            and self._words.nbytes + self._values.nbytes > self._capacity_bytes
        ):
            half = len(self._words) // 2
            self._words, self._values = self._words[:half], self._values[:half]
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits
        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        values = self._compute(uncached_words.to_numpy(zero_copy_only=False).tolist())
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._values = pa.concat_arrays([self._values, values])
        return self._values.take(cache_indices)
