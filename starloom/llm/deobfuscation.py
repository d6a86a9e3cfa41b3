"""Noisy-channel deobfuscation of words such as "1d10t", "i d i o t" and "idiiiiot".

Each input character has several possible decodings, each with a cost: a lookalike letter, a word
break, or a deletion. Viterbi search finds the most likely path through the resulting lattice, given
these costs and a character language model trained on the whole corpus.
"""

from __future__ import annotations

import io
import math
import re
import unicodedata
import uuid
from bisect import bisect_right
from collections import OrderedDict
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    collect_list,
    decode,
    explode,
    struct,
    substring,
)

from starloom.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_binary,
    to_list_array,
)
from starloom.llm.storage import TaskFolder
from starloom.llm.tasks import (
    Columns,
    map_chunks,
    broadcast_model,
    sanitized_text,
    with_computed_columns,
)
from starloom.llm.words import WordCache, TokenizedTexts
from starloom.scratch import new_scratch_path

# N-gram order: each character is conditioned on the previous three within the same word.
ORDER = 4
WORD_START = " " * (ORDER - 1)

# Maps digits, symbols and Cyrillic homoglyphs to the letters they may replace.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
    "а": "a",
    "е": "e",
    "о": "o",
    "р": "p",
    "с": "c",
    "х": "x",
    "і": "i",
}

# Channel costs, as negative log-probabilities.
SUBSTITUTION_COST = 1.0
DIGIT_AS_BREAK_COST = 6.0
LOOKALIKE_AS_BREAK_COST = 2.0
FILLER_COST = 1.0
DOUBLED_CHAR_COST = 6.0
ELONGATION_COST = 0.5

# A span without letters may be a literal number or symbol, at VERBATIM_COST per symbol.
# The remaining lookalikes are punctuation, which may also just surround a word.
SYMBOLS = "0123456789$+@€"
VERBATIM_COST = 4.0

# Minimum number of consecutive single characters that may form one spaced-out word.
MIN_SPACED_CHARS = 3

PLAIN_WORD_PATTERN = re.compile(r"([^\W\d_аеорсхі]+)[.,;:?]*")
DOUBLED_CHAR_PATTERN = re.compile(r"(.)\1")
CHAR_RUN_PATTERN = re.compile(r"((.)\2*)", re.DOTALL)


@dataclass(frozen=True)
class NgramShard:
    """Next-character counts for a sorted range of ``contexts``.

    The characters seen after context ``i`` are ``followers[offsets[i]:offsets[i + 1]]``.
    ``running`` holds the exclusive prefix sums of the follower counts, followed by their total.
    """

    contexts: np.ndarray
    offsets: np.ndarray
    followers: str
    running: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> NgramShard:
        contexts = np.array(batch["context"].to_pylist(), f"U{ORDER - 1}")
        counts, offsets = from_list_array(batch["uses"])
        return cls(
            contexts,
            offsets,
            "".join(batch["followers"].to_pylist()),
            lengths_to_offsets(counts),
        )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        followers = np.frombuffer(self.followers.encode(), np.uint8)
        np.savez(buffer, self.contexts, self.offsets, followers, self.running)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> NgramShard:
        contexts, offsets, followers, prefix_sums = np.load(
            io.BytesIO(content)
        ).values()
        return cls(contexts, offsets, followers.tobytes().decode(), prefix_sums)

    def counts(self, context: str, character: str) -> tuple[int, int, int]:
        """Return the counts of ``character``, all characters and distinct ones after ``context``."""
        index = self.contexts.searchsorted(context)
        if index == len(self.contexts) or self.contexts[index] != context:
            return 0, 0, 0
        start = self.offsets.item(index)
        end = self.offsets.item(index + 1)
        prefix_sums = self.running
        char_index = self.followers.find(character, start, end)
        count = (
            prefix_sums.item(char_index + 1) - prefix_sums.item(char_index)
            if char_index >= 0
            else 0
        )
        return count, prefix_sums.item(end) - prefix_sums.item(start), end - start


@dataclass
class Deobfuscator:
    """A noisy-channel decoder backed by character n-gram counts sharded across ``folder``.

    A space marks the end of a word. Shard ``names[i]`` begins at context ``starts[i]`` and takes
    ``sizes[i]`` bytes. Shards are range-partitioned so that each writing system needs only a few.
    Each worker keeps up to ``memory_bytes`` of shards in an LRU cache.
    """

    folder: TaskFolder
    starts: list[str]
    names: list[str]
    sizes: list[int]
    memory_bytes: int
    _loaded: OrderedDict = field(default_factory=OrderedDict, init=False, repr=False)

    @classmethod
    def train(cls, docs: DataFrame, memory_bytes: int = 64 << 20) -> Deobfuscator:
        """Count and store all character n-grams of alphabetic words, up to length ``ORDER``."""
        folder = TaskFolder.new(
            docs.sparkSession, new_scratch_path(docs.sparkSession, lasting=True)
        )

        def write_shard(piece: pa.RecordBatch) -> Columns:
            name = f"shard-{uuid.uuid4().hex}.npz"
            with folder.create(name) as stream:
                return (
                    piece["context"][:1],
                    [name],
                    [stream.write(NgramShard.of(piece).to_bytes())],
                )

        contexts = _aggregate_next_chars(docs).orderBy("context")
        manifest = map_chunks(
            contexts, write_shard, "start string, name string, bytes long"
        )
        return cls(
            folder,
            *manifest.toArrow().sort_by("start").to_pydict().values(),
            memory_bytes,
        )

    def _shard(self, shard_index: int) -> NgramShard:
        if shard_index not in self._loaded:
            required_bytes = sum(self.sizes[i] for i in (shard_index, *self._loaded))
            while self._loaded and required_bytes > self.memory_bytes:
                required_bytes -= self.sizes[self._loaded.popitem(last=False)[0]]
            self._loaded[shard_index] = NgramShard.from_bytes(
                self.folder.read(self.names[shard_index])
            )
        self._loaded.move_to_end(shard_index)
        return self._loaded[shard_index]

    def probability(self, context: str, character: str) -> float:
        """Return P(character | context) with Witten-Bell smoothing.

        The more distinct characters follow a context, the more weight the lower-order model gets.
        """
        backoff_prob = self.probability(context[1:], character) if context else 1e-3
        if (shard_index := bisect_right(self.starts, context) - 1) < 0:
            return backoff_prob
        count, total, num_distinct = self._shard(shard_index).counts(context, character)
        return (
            (count + num_distinct * backoff_prob) / (total + num_distinct)
            if total
            else backoff_prob
        )

    @cached_property
    def _advance(self) -> Callable[[str, str], tuple[str, float]]:
        @lru_cache(1 << 17)
        def advance(context: str, character: str) -> tuple[str, float]:
            if not character or (character, context) == (" ", WORD_START):
                return context, 0.0
            cost = -math.log(self.probability(context, character))
            return WORD_START if character == " " else context[1:] + character, cost

        return advance

    def read(self, span: str) -> str:
        """Decode a span to its most likely lowercase words, or "" for a literal number or symbol."""
        span = unicodedata.normalize("NFKC", span).lower()
        if (
            plain_match := PLAIN_WORD_PATTERN.fullmatch(span)
        ) and not DOUBLED_CHAR_PATTERN.search(span):
            return plain_match[1]
        if any(map(str.isalpha, span)):
            return self._search(build_lattice(plain_match[1] if plain_match else span))
        return self._search(*_build_symbol_lattice(span))

    def _search(
        self, lattice: list[tuple[tuple[str, float], ...]], cost_limit: float = math.inf
    ) -> str:
        """Return the words on the Viterbi path, or "" if no path costs less than ``cost_limit``."""
        # Track the best path to each context as its cost and a linked list of backpointers.
        advance = self._advance
        best_paths = {WORD_START: (0.0, None)}
        for arcs in lattice:
            next_paths = {}
            for context, (cost, backpointer) in best_paths.items():
                for character, channel_cost in arcs:
                    state, model_cost = advance(context, character)
                    total_cost = cost + channel_cost + model_cost
                    if total_cost < (
                        next_paths[state][0] if state in next_paths else cost_limit
                    ):
                        next_paths[state] = total_cost, (character, backpointer)
            if not (best_paths := next_paths):
                return ""
        characters, (_, backpointer) = [], best_paths[WORD_START]
        while backpointer:
            character, backpointer = backpointer
            characters.append(character)
        return " ".join("".join(reversed(characters)).split())

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(lambda spans: pa.array([*map(self.read, spans)], pa.string()))

    def restore(self, texts: pa.Array) -> pa.Array:
        """Deobfuscate each text and join its words with single spaces."""
        spans = _split_spans(texts)
        decoded = self._memo(spans.distinct)
        non_empty = np.flatnonzero(pc.binary_length(decoded).to_numpy()[spans.codes])
        word_lists = to_list_array(
            decoded.take(spans.codes[non_empty]),
            np.searchsorted(non_empty, spans.offsets),
        )
        return pc.binary_join(word_lists, " ")

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add a ``restored`` column, which is empty if the text is null or has no words."""
        broadcast = broadcast_model(docs.sparkSession, self)

        def restore_batch(piece: pa.RecordBatch) -> Columns:
            return [broadcast.value.restore(piece["text"])]

        return with_computed_columns(
            docs, [sanitized_text()], restore_batch, "restored string"
        )


def build_lattice(span: str) -> list[tuple[tuple[str, float], ...]]:
    """Return the (character, cost) arcs for each decoding step. The last step ends the word."""
    steps = []
    for run, character in CHAR_RUN_PATTERN.findall(span):
        steps += _build_run_steps(character, min(len(run), 3))
    return [*steps, ((" ", 0.0),)]


def _build_symbol_lattice(
    span: str,
) -> tuple[list[tuple[tuple[str, float], ...]], float]:
    """Return the symbol-to-letter lattice and the verbatim cost of a span without letters."""
    steps = []
    verbatim_cost = FILLER_COST * span.count(" ")
    for run, character in CHAR_RUN_PATTERN.findall(span):
        for arcs in _build_run_steps(character, min(len(run), 3)):
            if character in SYMBOLS:
                arcs = tuple(
                    arc
                    for arc in arcs
                    if arc[0].isalpha() or arc == ("", ELONGATION_COST)
                )
            verbatim_cost += min(
                [VERBATIM_COST, *(cost for label, cost in arcs if not label.isalpha())]
            )
            steps.append(arcs)
    return [*steps, ((" ", 0.0),)], verbatim_cost


@lru_cache(1 << 14)
def _build_run_steps(
    character: str, length: int
) -> list[tuple[tuple[str, float], ...]]:
    arcs = dict.fromkeys(LOOKALIKES.get(character, ""), SUBSTITUTION_COST)
    if unicodedata.category(character)[0] in "LM":
        arcs[character] = 0.0
    elif character.isdigit():
        arcs[" "] = DIGIT_AS_BREAK_COST
    elif arcs:
        arcs |= {
            " ": LOOKALIKE_AS_BREAK_COST,
            "": LOOKALIKE_AS_BREAK_COST + FILLER_COST,
        }
    else:
        arcs = {" ": 0.0, "": FILLER_COST}
    repeat_arcs = (
        {"": DOUBLED_CHAR_COST, **arcs}
        if length == 2
        else {**arcs, "": ELONGATION_COST}
    )
    return [tuple(arcs.items()), *[tuple(repeat_arcs.items())] * (length - 1)]


def _split_spans(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words, merging each run of spaced-out characters into one span."""
    words = TokenizedTexts.split(texts)
    is_single_char = (
        pc.utf8_length(pc.utf8_trim(words.distinct, ".,;:?\"'")).to_numpy() == 1
    )
    single_char_mask = is_single_char[words.codes]
    doc_indices = offsets_to_parent_indices(words.offsets)
    continues_run = np.zeros(len(single_char_mask) + 1, bool)
    continues_run[1:-1] = (
        single_char_mask[1:]
        & single_char_mask[:-1]
        & (doc_indices[1:] == doc_indices[:-1])
    )
    starts, ends = np.flatnonzero(np.diff(continues_run)).reshape(-1, 2).T
    is_spaced = ends - starts + 1 >= MIN_SPACED_CHARS
    if not is_spaced.any():
        return words
    codes = words.codes.copy()
    keep_mask = np.ones(len(single_char_mask), bool)
    span_codes = {}
    for start, end in zip(starts[is_spaced], ends[is_spaced]):
        span = " ".join(words.distinct.take(codes[start : end + 1]).to_pylist())
        codes[start] = span_codes.setdefault(
            span, len(words.distinct) + len(span_codes)
        )
        keep_mask[start + 1 : end + 1] = False
    vocabulary = pa.concat_arrays(
        [words.distinct, pa.array([*span_codes], pa.string())]
    )
    return TokenizedTexts(
        vocabulary,
        codes[keep_mask],
        np.searchsorted(np.flatnonzero(keep_mask), words.offsets),
    )


def _aggregate_next_chars(docs: DataFrame) -> DataFrame:
    """Return each ``context`` with its next characters (``followers``) and their counts (``uses``).

    ``followers`` is a single string. Row size is bounded by the size of the alphabet.
    """
    partial_counts = map_chunks(
        docs.select(sanitized_text()), _count_ngrams, "gram binary, uses long"
    )
    total_count = F.sum("uses").alias("uses")
    ngram = decode("gram", "UTF-32")
    contexts = (substring(ngram, ORDER - length, length) for length in range(ORDER))
    context = explode(array(*contexts)).alias("context")
    last_char = substring(ngram, ORDER, 1)
    ngrams = (
        partial_counts.groupBy("gram")
        .agg(total_count)
        .select(context, last_char.alias("last"), "uses")
    )
    by_context = ngrams.groupBy("context", "last").agg(total_count).groupBy("context")
    next_chars = by_context.agg(collect_list(struct("last", "uses")).alias("next"))
    return next_chars.select(
        "context", array_join("next.last", "").alias("followers"), "next.uses"
    )


def _count_ngrams(piece: pa.RecordBatch) -> Columns:
    words = TokenizedTexts.split(piece["text"])
    normalized = pc.utf8_lower(pc.utf8_trim(words.distinct, ".,;:?!\"'()"))
    is_alpha = pc.utf8_is_alpha(normalized)
    padded = pc.binary_join_element_wise(
        WORD_START, normalized.filter(is_alpha), " ", ""
    )
    if not len(padded):
        return [], []
    counts = (
        pa.array(words.counts())
        .filter(is_alpha)
        .to_numpy()
        .repeat(pc.utf8_length(padded))
    )
    joined = pc.binary_join(to_list_array(padded, [0, len(padded)]), "")[0].as_py()
    ngrams = sliding_window_view(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32), ORDER
    )
    in_word = np.flatnonzero((ngrams[:, -1] != ord(" ")) | (ngrams[:, -2] != ord(" ")))
    table = pa.table(
        {"gram": to_binary(ngrams[in_word].astype(">u4")), "uses": counts[in_word]}
    )
    totals = table.group_by("gram", use_threads=False).aggregate([("uses", "sum")])
    return totals["gram"], totals["uses_sum"]
