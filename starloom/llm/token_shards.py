"""Store a tokenised corpus as binary shards that support in-place reads, counts and searches.

Each shard file is one Zstandard frame of little-endian data: the ``HEADER``, the document ids and
token counts (int64 each), the alphabet (uint32), and the bit planes of a wavelet matrix.
The ``manifest`` Parquet table is written last and records each shard's start offset in the corpus.
"""

from __future__ import annotations

import io
import json
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence, shiftright
from tokenizers import Tokenizer

from starloom.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    find_run_offsets,
    to_list_array,
)
from starloom.llm.bits import WORD, BitVector, count_required_words
from starloom.llm.storage import TaskFolder
from starloom.llm.tasks import Columns, map_partitions, broadcast_model, sanitized_text
from starloom.llm.wavelet import WaveletMatrix
from starloom.llm.words import WordCache, TokenizedTexts
from starloom.operators.joins import lookup
from starloom.operators.ordering import range_partition_rows, total
from starloom.operators.planning import get_shuffle_partitions
from starloom.scratch import stage

MAGIC = b"WAVELET1"

# Magic bytes, then counts of documents, leading null document ids, and distinct token ids.
HEADER = struct.Struct("<8s3Q")

MANIFEST = "manifest"

# Target number of tokens per batch that a reader returns to Spark.
BATCH_TOKENS = 1 << 20

# A "plain word" is a sequence of ASCII letters followed by at most one of these characters.
CLOSING_PUNCTUATION = ".,;:!?"

# For a plain word, these preprocessing steps only lowercase it and split off its punctuation.
CLIP_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}


@dataclass
class TextEncoder:
    """Encode texts as token ids using a ``tokenizers`` definition, appending ``end_id`` to each.

    Set ``by_words`` if the tokenizer drops whitespace and processes words independently. Each
    distinct word is then tokenised only once, which produces the same ids several times faster.
    """

    definition: str
    end_id: int
    by_words: bool = False

    @classmethod
    def from_file(cls, path: str, end_id: int, by_words: bool = False) -> TextEncoder:
        definition = Path(path).read_text(encoding="utf-8")
        if by_words:
            spaced_ids, word_ids = (
                cls(definition, end_id)._tokenize([" a\n\ta  ", "a"]).to_pylist()
            )
            if spaced_ids != word_ids + word_ids:
                raise ValueError(
                    f"{path} encodes white space, so it cannot be applied by words"
                )
        return cls(definition, end_id, by_words)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism by default because each Spark task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(
            self._tokenize_words if self._knows_plain_words() else self._tokenize
        )

    def _knows_plain_words(self) -> bool:
        """Check that the tokenizer uses ``CLIP_STEPS`` and no added token can match in a plain word."""
        config = json.loads(self.definition)
        return all(
            config.get(name) == step for name, step in CLIP_STEPS.items()
        ) and not any(
            token["normalized"]
            or re.fullmatch(f"[A-Za-z{CLOSING_PUNCTUATION}]*", token["content"])
            for token in config.get("added_tokens", ())
        )

    def _tokenize_words(self, texts: list[str]) -> pa.ListArray:
        """Tokenise words, sending plain ones directly to the model to skip costly preprocessing."""
        words = pa.array(texts, pa.string())
        is_plain = pc.match_substring_regex(
            words, rf"\A[A-Za-z]+[{CLOSING_PUNCTUATION}]?\z"
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        if not is_plain.any():
            return self._tokenize(texts)
        lowercased = pc.ascii_lower(words.filter(is_plain))
        pretokens = TokenizedTexts.split(
            pc.replace_substring_regex(lowercased, f"[{CLOSING_PUNCTUATION}]", r" \0")
        )
        ids = []
        offsets = [0]
        tokenize = self._tokenizer.model.tokenize
        for pretoken in pretokens.distinct.to_numpy(zero_copy_only=False):
            ids += [token.id for token in tokenize(pretoken)]
            offsets.append(len(ids))
        plain_ids = pretokens.expand(
            to_list_array(np.array(ids, np.int32), np.array(offsets))
        )
        fallback_ids = self._tokenize(words.filter(~is_plain).to_pylist())
        indices = (
            np.where(is_plain, is_plain.cumsum(), len(plain_ids) + (~is_plain).cumsum())
            - 1
        )
        return pa.concat_arrays([plain_ids, fallback_ids]).take(indices)

    def _tokenize(self, texts: list[str]) -> pa.ListArray:
        ids, offsets = [], [0]
        for batch in batched(texts, 256):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                offsets.append(len(ids))
        return to_list_array(np.array(ids, np.int32), np.array(offsets))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self.by_words:
            words = TokenizedTexts.split(texts)
            ids, offsets = from_list_array(words.expand(self._memo(words.distinct)))
        else:
            ids, offsets = from_list_array(self._tokenize(texts.to_pylist()))
        return to_list_array(
            np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(len(offsets))
        )


@dataclass(frozen=True)
class Shard:
    """A contiguous range of documents. Document ``i`` spans tokens ``offsets[i]:offsets[i + 1]``."""

    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: WaveletMatrix

    @classmethod
    def of(cls, doc_ids: pa.Array, ids: pa.ListArray) -> Shard:
        tokens, offsets = from_list_array(ids)
        return cls(doc_ids, offsets, WaveletMatrix.of(tokens))

    def to_bytes(self) -> bytes:
        alphabet = self.tokens.alphabet
        sections = [
            HEADER.pack(
                MAGIC, len(self.doc_ids), self.doc_ids.null_count, len(alphabet)
            ),
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            np.diff(self.offsets).astype("<i8"),
            alphabet.astype("<u4"),
            *(plane.words for plane in self.tokens.planes),
        ]
        return zstandard.ZstdCompressor(write_checksum=True).compress(
            b"".join(sections)
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        stream = io.BytesIO(zstandard.decompress(content))
        magic, n_docs, n_null_ids, n_symbols = HEADER.unpack(stream.read(HEADER.size))
        if magic != MAGIC:
            raise ValueError("not a token shard")

        def read_section(dtype: np.dtype | str, count: int) -> np.ndarray:
            return np.frombuffer(stream.read(np.dtype(dtype).itemsize * count), dtype)

        doc_ids = pa.array(
            read_section("<i8", n_docs), mask=np.arange(n_docs) < n_null_ids
        )
        offsets = lengths_to_offsets(read_section("<i8", n_docs))
        alphabet = read_section("<u4", n_symbols)
        n_tokens = int(offsets[-1])
        n_levels = (n_symbols - 1).bit_length()
        planes = [
            BitVector(read_section(WORD, count_required_words(n_tokens)))
            for _ in range(n_levels)
        ]
        return cls(doc_ids, offsets, WaveletMatrix(n_tokens, alphabet, planes))


def write_token_shards(
    docs: DataFrame, path: str, encoder: TextEncoder, shard_tokens: int = 1 << 23
) -> TokenShards:
    """Tokenise ``docs`` and write shards to a new directory in ascending ``doc_id`` order.

    A shard is closed once it reaches ``shard_tokens``; documents are never split. Null or empty
    text encodes to just the EOS token. Rows with a null ``doc_id`` come first, and rows with
    duplicate ids are all written, ordered by text.
    """
    spark = docs.sparkSession
    folder = TaskFolder.new(spark, path)
    encoder_bc = broadcast_model(spark, encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoded = (
            pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": encoder_bc.value(batch["text"])}
            )
            for batch in batches
        )
        for shard_index, rows in enumerate(_split_into_shards(encoded, shard_tokens)):
            shard = Shard.of(rows["doc_id"], rows["ids"])
            name = (
                f"shard-{TaskContext.get().partitionId():07}-{shard_index:07}.wavelet"
            )
            with folder.create(name) as stream:
                stream.write(shard.to_bytes())
            yield [name], [len(rows)], [shard.tokens.size]

    texts = docs.select(col("doc_id").cast("long"), sanitized_text())
    sorted_docs = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    shard_stats = stage(
        map_partitions(
            sorted_docs, write_partition, "file string, n_docs long, n_tokens long"
        )
    )
    manifest = range_partition_rows(shard_stats, ["file"]).with_preceding(
        start=total("n_tokens")
    )
    manifest.rows().write.parquet(folder / MANIFEST)
    return TokenShards(spark, path)


def _split_into_shards(
    batches: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer, remaining_tokens = [], shard_tokens
    for batch in batches:
        while len(batch):
            cumulative_tokens = np.cumsum(batch["ids"].value_lengths().to_numpy())
            n_rows = min(
                np.searchsorted(cumulative_tokens, remaining_tokens) + 1, len(batch)
            )
            buffer.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_tokens = remaining_tokens - cumulative_tokens[n_rows - 1]
            if remaining_tokens <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_tokens = [], shard_tokens
    if buffer:
        yield pa.concat_batches(buffer)


class TokenShards:
    """Query the output of ``write_token_shards``, distributing shards across Spark tasks."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = TaskFolder.at(spark, path)
        self.manifest = spark.read.parquet(self.folder / MANIFEST)

    def _each_shard(
        self, func: Callable[[Shard, int], Iterable[Columns]], schema: str
    ) -> DataFrame:
        folder = self.folder

        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                yield from func(
                    Shard.from_bytes(folder.read(entry["file"])), entry["start"]
                )

        return map_partitions(
            self.manifest.repartition(get_shuffle_partitions(self.manifest)),
            process_partition,
            schema,
        )

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its token ``ids`` and its ``start`` offset in the corpus."""

        def read_documents(shard: Shard, shard_start: int) -> Iterator[Columns]:
            ids = shard.tokens.decode()
            doc_starts = shard.offsets[:-1]
            for start, end in pairwise(find_run_offsets(doc_starts // BATCH_TOKENS)):
                offsets = shard.offsets[start : end + 1]
                id_lists = to_list_array(
                    ids[offsets[0] : offsets[-1]], offsets - offsets[0]
                )
                yield shard.doc_ids[start:end], shard_start + doc_starts[
                    start:end
                ], id_lists

        return self._each_shard(
            read_documents, "doc_id long, start long, ids array<int>"
        )

    def count(self, token: int) -> DataFrame:
        """Count ``token`` in each document that contains it, using only rank queries."""

        def count_in_shard(shard: Shard, _: int) -> Iterator[Columns]:
            counts = np.diff(shard.tokens.rank(token, shard.offsets))
            yield shard.doc_ids.filter(counts > 0), counts[counts > 0]

        return self._each_shard(count_in_shard, "doc_id long, count long")

    def occurrences(self, token: int) -> DataFrame:
        """Return the ``doc_id``, document ``offset`` and corpus ``position`` of each occurrence."""

        def find_in_shard(shard: Shard, shard_start: int) -> Iterator[Columns]:
            positions = shard.tokens.occurrences(token)
            doc_indices = np.searchsorted(shard.offsets, positions, side="right") - 1
            yield shard.doc_ids.take(doc_indices), positions - shard.offsets[
                doc_indices
            ], shard_start + positions

        return self._each_shard(
            find_in_shard, "doc_id long, offset long, position long"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return the ``token`` at each corpus ``position``, dropping out-of-range positions."""
        folder = self.folder
        shard_end = col("start") + col("n_tokens")

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            load_shard = lru_cache(1)(lambda name: Shard.from_bytes(folder.read(name)))
            for batch in batches:
                shard_starts = batch["start"].to_numpy()
                batch_positions = batch["position"].to_numpy()
                for start, end in pairwise(find_run_offsets(shard_starts)):
                    tokens = load_shard(batch["file"][start].as_py()).tokens
                    yield batch_positions[start:end], tokens.access(
                        batch_positions[start:end] - shard_starts[start]
                    )

        # Bucket positions into ranges of 2**20 tokens to match them to shards with an equi-join.
        buckets = sequence(shiftright("start", 20), shiftright(shard_end - 1, 20))
        position = col("position").cast("long")
        matched = lookup(
            positions.select(position, shiftright(position, 20).alias("stretch")),
            self.manifest.withColumn("stretch", explode(buckets)),
            "stretch",
            "inner",
        ).where((position >= col("start")) & (position < shard_end))
        by_shard = matched.hint("rebalance", "start").sortWithinPartitions("start")
        return map_partitions(by_shard, read_tokens, "position long, token int")
