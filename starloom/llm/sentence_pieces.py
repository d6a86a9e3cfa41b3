"""BPE encoding and decoding that exactly matches the output of the SentencePiece library."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.llm.arrays import (
    from_binary,
    from_list_array,
    offsets_to_parent_indices,
    to_list_array,
)
from starloom.llm.backtracking import BacktrackingEncoder
from starloom.llm.tasks import (
    Columns,
    broadcast_model,
    sanitized_text,
    with_computed_columns,
)
from starloom.llm.words import WordCache, TokenizedTexts

# Field numbers and enum values from the model file's protobuf schema.
PIECES, TRAINER, NORMALIZER, DENORMALIZER = 1, 2, 3, 5
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE, SPACE_AS_SUFFIX, BYTE_FALLBACK, UNKNOWN_SURFACE = 3, 24, 35, 44
CHARACTER_MAP, DUMMY_PREFIX, SQUEEZE_SPACES, ESCAPE_SPACES = 2, 3, 4, 5
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
BPE = 2

# Marker that represents a space within a piece.
SPACE_MARK = "▁"

ESCAPED_BYTE = re.compile(r"[\udc80-\udcff]")


@dataclass
class PieceModel:
    """Vocabulary indexed by token id. ``surfaces`` holds each piece's bytes, spaces unescaped."""

    surfaces: list[bytes]
    scores: list[float]
    kinds: list[int]
    dummy_prefix: bool

    @classmethod
    def from_file(cls, path: str) -> PieceModel:
        """Load a BPE model with byte fallback and no text normalisation; reject other models."""
        fields = list(_fields(Path(path).read_bytes()))
        specs = (
            dict(fields).get(field_number, b"")
            for field_number in (TRAINER, NORMALIZER, DENORMALIZER)
        )
        trainer, normalizer, denormalizer = (dict(_fields(spec)) for spec in specs)
        pieces = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == PIECES
        ]
        kinds = [piece.get(PIECE_KIND, NORMAL) for piece in pieces]
        requirements = {
            "be of type BPE": trainer.get(MODEL_TYPE) == BPE,
            "fall back to bytes": trainer.get(BYTE_FALLBACK),
            "mark spaces as prefixes": normalizer.get(ESCAPE_SPACES, True)
            and not trainer.get(SPACE_AS_SUFFIX),
            "keep repeated spaces": not normalizer.get(SQUEEZE_SPACES, True),
            "map no characters": not normalizer.get(CHARACTER_MAP)
            and not denormalizer.get(CHARACTER_MAP),
            "have no user-defined or unused pieces": {*kinds}
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"{path} must {' and '.join(unmet)}")
        unk_surface = trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode())
        return cls(
            [
                _piece_to_surface(piece[PIECE_TEXT], kind, unk_surface)
                for piece, kind in zip(pieces, kinds)
            ],
            [
                struct.unpack("<f", piece.get(PIECE_SCORE, bytes(4)))[0]
                for piece in pieces
            ],
            kinds,
            bool(normalizer.get(DUMMY_PREFIX, True)),
        )

    def _ids_of_kind(self, target_kind: int) -> dict[bytes, int]:
        return {
            self.surfaces[i]: i
            for i, kind in enumerate(self.kinds)
            if kind == target_kind
        }

    @cached_property
    def _separable(self) -> np.ndarray:
        """Lookup table flagging byte pairs that never occur inside a piece or UTF-8 character."""
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        for surface in self._ids_of_kind(NORMAL):
            separable[list(surface[:-1]), list(surface[1:])] = False
        return separable.ravel()

    @cached_property
    def _memo(self) -> WordCache:
        piece_to_id = {
            surface.decode(): i for surface, i in self._ids_of_kind(NORMAL).items()
        }
        byte_to_id = {surface[0]: i for surface, i in self._ids_of_kind(BYTE).items()}
        split = BacktrackingEncoder(
            {piece: self.scores[i] for piece, i in piece_to_id.items()}
        ).split

        def encode_segments(segments: list[str]) -> pa.ListArray:
            ids, offsets = [], [0]
            for segment in segments:
                for piece in split(segment):
                    if piece in piece_to_id:
                        ids.append(piece_to_id[piece])
                    else:
                        ids += [byte_to_id[byte] for byte in piece.encode()]
                offsets.append(len(ids))
            return to_list_array(np.array(ids, np.int32), np.array(offsets))

        return WordCache(encode_segments)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Split texts at boundaries no merge can cross, then encode each distinct segment once."""
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        if self.dummy_prefix:
            prefixed = pc.binary_join_element_wise("", texts, " ")
            texts = pc.if_else(pc.equal(texts, ""), "", prefixed)
        data, offsets = from_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        parts = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        segments = TokenizedTexts.of(parts, np.searchsorted(boundaries, offsets))
        return segments.expand(self._memo(segments.distinct))

    @cached_property
    def _decoding(self) -> tuple[pa.Array, np.ndarray]:
        return pa.array(self.surfaces, pa.binary()), np.array(self.kinds, np.uint8)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode ids, skipping control tokens and replacing each invalid UTF-8 byte with U+FFFD."""
        (ids, offsets), (surfaces, kinds) = from_list_array(id_lists), self._decoding
        ids = np.where(
            (ids >= 0) & (ids < len(kinds)), ids, self.kinds.index(UNKNOWN)
        ).astype(int)
        joined = pc.binary_join(
            to_list_array(surfaces.take(ids), offsets), b""
        ).to_pylist()
        rows_with_control = set(
            offsets_to_parent_indices(offsets)[kinds[ids] == CONTROL].tolist()
        )
        texts = []
        for row, content in enumerate(joined):
            row_tokens = ids[offsets[row] : offsets[row + 1]]
            if row in rows_with_control:
                # A control token terminates a byte sequence, even in the middle of a character.
                runs = groupby(row_tokens, lambda i: self.kinds[i] == CONTROL)
                text = "".join(
                    _decode_utf8(b"".join(self.surfaces[i] for i in run))
                    for _, run in runs
                )
                row_tokens = row_tokens[kinds[row_tokens] != CONTROL]
            else:
                text = _decode_utf8(content)
            is_prefixed = (
                self.dummy_prefix and len(row_tokens) and kinds[row_tokens[0]] == NORMAL
            )
            texts.append(text.removeprefix(" ") if is_prefixed else text)
        return texts


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add an ``ids`` column without BOS or EOS tokens. Null or empty text yields an empty array.

    Rows are encoded independently without a shuffle, so duplicate rows and null ids pass through.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    return with_computed_columns(
        docs,
        [sanitized_text()],
        lambda batch: [model_bc.value.encode(batch["text"])],
        "ids array<int>",
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into a new ``decoded`` text column.

    A null array is treated as empty. Null and out-of-vocabulary ids decode as the unknown piece.
    """
    model_bc = broadcast_model(df.sparkSession, model)
    return with_computed_columns(
        df,
        [col("ids")],
        lambda batch: [model_bc.value.decode(batch["ids"])],
        "decoded string",
    )


def round_trip_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Fuse ``encode_pieces`` and ``decode_pieces`` to use one Python worker per task, not two."""
    model_bc = broadcast_model(docs.sparkSession, model)

    def encode_and_decode(batch: pa.RecordBatch) -> Columns:
        ids = model_bc.value.encode(batch["text"])
        return ids, model_bc.value.decode(ids)

    return with_computed_columns(
        docs, [sanitized_text()], encode_and_decode, "ids array<int>, decoded string"
    )


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return ESCAPED_BYTE.sub("�", content.decode(errors="surrogateescape"))


def _piece_to_surface(piece: bytes, kind: int, unk_surface: bytes) -> bytes:
    if kind == BYTE:
        return bytes([int(piece.strip(b"<>"), 16)])
    return {
        NORMAL: piece.replace(SPACE_MARK.encode(), b" "),
        UNKNOWN: unk_surface,
        CONTROL: b"",
    }[kind]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield protobuf (field number, value) pairs, with varints as ints and the rest as bytes."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += length
            yield field_number, message[offset - length : offset]
