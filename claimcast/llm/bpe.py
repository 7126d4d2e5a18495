"""Byte-level BPE tokenization from a rank file, backed by SentencePiece.

A rank file lists byte strings in merge order. SentencePiece merges the adjacent pair whose result
scores highest, breaking ties leftmost first. The two are equivalent when each byte maps to one
character and each piece's score is its negated rank. The model is therefore built directly from
the vocabulary, with normalisation disabled and no training.

Encoding and decoding are column expressions: they need no shuffle and affect no other column.
"""

from __future__ import annotations

import base64
import struct
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from claimcast.llm.batches import (
    TextSlices,
    limit_arrow_batch_size,
    lengths_to_offsets,
    map_texts,
)
from claimcast.sources.errors import InputError

# Pre-tokenization pattern for the public GPT-2 style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limits the broadcast size. Single-precision scores could distinguish up to 2**24 ranks.
MAX_PIECES = 1 << 20
MAX_CACHED_PRE_TOKENS = 300_000

# Map byte b to U+0100 + b. These are all letters, so SentencePiece treats none of them specially.
_BYTE_TO_UNICODE = {byte: 0x100 + byte for byte in range(256)}

# Field numbers and enum values from SentencePiece's model protobuf.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE, _SCORE, _PIECE_TYPE, _UNKNOWN = 1, 2, 3, 2
_MODEL_TYPE, _BPE = 3, 2
_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


@dataclass(frozen=True)
class ByteTokenizer:
    """Tokenizer with a broadcast vocabulary. Token ids are ranks; there are no special tokens."""

    pieces: Broadcast
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> ByteTokenizer:
        """Load the vocabulary from a local rank file and broadcast it to the executors."""
        limit_arrow_batch_size(spark)
        return cls(spark.sparkContext.broadcast(read_pieces(path)), pattern)

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids without truncation. Null or empty text gives an empty array.

        Rows are encoded independently: duplicates get the same ids, and an empty table stays empty.
        """

        def encode_texts(slices: TextSlices) -> Iterator[pa.Array]:
            return map(_Encoder(self.pieces.value, self.pattern).encode, slices)

        return map_texts(text, encode_texts, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Return null if the array is null or has an unknown id."""

        def decode_lists(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            pieces = pa.array(self.pieces.value)
            return (_decode(pieces, column) for column in columns)

        return arrow_udf(decode_lists, "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a text's token ``ids`` and their ``decoded`` bytes from a single Python UDF."""

        def encode_and_decode(slices: TextSlices) -> Iterator[pa.Array]:
            pieces = pa.array(self.pieces.value)
            for ids in map(_Encoder(self.pieces.value, self.pattern).encode, slices):
                yield pa.StructArray.from_arrays(
                    [ids, _decode(pieces, ids)], ["ids", "decoded"]
                )

        return map_texts(
            text, encode_and_decode, "struct<ids: array<int>, decoded: binary>"
        )


def read_pieces(path: str) -> list[bytes]:
    """Read pieces in rank order from a local ``.tiktoken`` file of ``<base64> <rank>`` lines."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    by_rank = {int(rank): base64.b64decode(piece) for piece, rank in lines}
    if by_rank.keys() != set(range(min(len(by_rank), MAX_PIECES))):
        raise InputError(
            f"the ranks of {path} must count from 0 and stay under {MAX_PIECES}"
        )
    if not {bytes([byte]) for byte in range(256)} <= set(by_rank.values()):
        raise InputError(f"{path} lacks a piece for some single bytes")
    return [by_rank[rank] for rank in range(len(by_rank))]


def build_sentencepiece_model(pieces: Sequence[bytes]) -> bytes:
    """Build a serialised model where piece ``i`` is ``pieces[i]``. ``<unk>`` is never emitted."""
    entries = [
        {_PIECE: _bytes_to_unicode(piece), _SCORE: float(-rank)}
        for rank, piece in enumerate(pieces)
    ]
    entries.append({_PIECE: "<unk>", _PIECE_TYPE: _UNKNOWN})
    normalizer_spec = {
        _NAME: "identity",
        _ADD_DUMMY_PREFIX: False,
        _REMOVE_EXTRA_WHITESPACES: False,
        _ESCAPE_WHITESPACES: False,
    }
    specs = {_TRAINER_SPEC: {_MODEL_TYPE: _BPE}, _NORMALIZER_SPEC: normalizer_spec}
    return b"".join(
        _encode_protobuf_message({_PIECES: entry}) for entry in entries
    ) + _encode_protobuf_message(specs)


class _Encoder(dict):
    """Cache from pre-token to packed token ids. BPE merges run only on a cache miss."""

    def __init__(self, pieces: Sequence[bytes], pattern: str):
        self._ranks = {piece: rank for rank, piece in enumerate(pieces)}
        self._model = sentencepiece.SentencePieceProcessor(
            model_proto=build_sentencepiece_model(pieces)
        )
        self._split = regex.compile(pattern).findall

    def __missing__(self, pre_token: str) -> bytes:
        if len(self) >= MAX_CACHED_PRE_TOKENS:
            self.clear()
        raw = pre_token.encode()
        # A pre-token in the vocabulary maps directly to its id, even if merges would not reach it.
        ids = (
            [self._ranks[raw]]
            if raw in self._ranks
            else self._model.encode(_bytes_to_unicode(raw))
        )
        packed = self[pre_token] = array("i", ids).tobytes()
        return packed

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        packed = [b"".join(map(self.__getitem__, self._split(text))) for text in texts]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, packed))) // ids.itemsize, ids
        )


def _decode(pieces: pa.Array, id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(pieces)))
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    piece_lists = pa.ListArray.from_arrays(
        offsets, pieces.take(valid_ids), mask=id_lists.is_null()
    )
    return pc.binary_join(piece_lists, pa.scalar(b""))


def _bytes_to_unicode(raw: bytes) -> str:
    return raw.decode("latin-1").translate(_BYTE_TO_UNICODE)


def _encode_protobuf_message(fields: dict[int, object]) -> bytes:
    """Encode a mapping of field numbers to values in the protobuf wire format."""
    message = b""
    for field_number, value in fields.items():
        if isinstance(value, int):
            message += _encode_varint(field_number << 3) + _encode_varint(value)
        elif isinstance(value, float):
            message += _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        else:
            payload = (
                value.encode()
                if isinstance(value, str)
                else _encode_protobuf_message(value)
            )
            message += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return message


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
