"""Byte-pair encoding (BPE) by backtracking, without applying merges to the full text.

A token sequence is a valid BPE encoding if and only if re-encoding each adjacent pair on its own
yields the same two tokens. Each prefix therefore has one valid encoding, which can be found left to
right: try the longest token first, backtrack on failure and never revisit a failed position.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

import ahocorasick

PAIR_CACHE_SIZE = 1 << 18


class BacktrackingEncoder:
    """Tokenizes text using the vocabulary in ``scores``, falling back to single characters."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._shorter = {token: self._longest_prefix(token) for token in scores}
        self._matcher = ahocorasick.Automaton()
        for token in scores:
            self._matcher.add_word(token, (len(token) - 1, token))
        self._matcher.make_automaton()
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)

    def _longest_prefix(self, token: str) -> str:
        prefix = token[:-1]
        while len(prefix) > 1 and prefix not in self._scores:
            prefix = prefix[:-1]
        return prefix

    def merge(self, text: str) -> list[str]:
        """Run reference BPE: repeatedly merge the highest-scoring pair, leftmost first on ties."""
        tokens, get_score = list(text), self._scores.get
        while True:
            best_pos, best_score = None, None
            for pos, (left, right) in enumerate(pairwise(tokens)):
                score = get_score(left + right)
                if score is not None and (best_pos is None or score > best_score):
                    best_pos, best_score = pos, score
            if best_pos is None:
                return tokens
            tokens[best_pos : best_pos + 2] = [tokens[best_pos] + tokens[best_pos + 1]]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether ``right`` can follow ``left``, which is empty at the start of the text."""
        return self.merge(left + right) == ([left, right] if left else [right])

    def split(self, text: str) -> list[str]:
        """Return the same tokens as ``merge``, in time linear in the text length."""
        longest_match = [*text, ""]
        for end, (offset, token) in self._matcher.iter(text):
            longest_match[end - offset] = token
        is_compatible = self._compatible
        get_prefix = self._shorter.get
        length = len(text)
        failed_bitmap = bytearray(length // 8 + 1)
        tokens, pos, token = [""], 0, longest_match[0]
        while pos < length:
            end = pos + len(token)
            if not failed_bitmap[end >> 3] >> (end & 7) & 1 and is_compatible(
                tokens[-1], token
            ):
                tokens.append(token)
                pos, token = end, longest_match[end]
                continue
            while not (token := get_prefix(token)):
                failed_bitmap[pos >> 3] |= 1 << (pos & 7)
                token = tokens.pop()
                pos -= len(token)
        return tokens[1:]
