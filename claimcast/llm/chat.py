"""Format conversations for training, with a loss mask aligned by byte offsets.

The template for a turn is ``<|im_start|>role<|im_sep|>text<|im_end|>`` plus a newline. Each
conversation is rendered in full and encoded once, so its tokens match what the model will see.
Byte-level tokens cover the text contiguously, so their offsets are the cumulative sum of their
lengths. Each text's byte span is then mapped to a token span by binary search. The three markers
are special tokens, so no token crosses a text boundary.

In roles and texts, ``<|`` is escaped by inserting a backslash, as is ``<\\|`` and so on. This
prevents special-token injection, and the original content is always recoverable.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    isnull,
    length,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimcast.llm.batches import limit_arrow_batch_size, lengths_to_offsets
from claimcast.llm.bpe import SPLIT_PATTERN, read_pieces
from claimcast.operators.ordering import OrderedGroups, group_total, running_sum

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"
PART_CHARS = 1 << 19

_FORMATTED_SCHEMA = """conv_id bigint, part bigint, whole boolean, formatted string, token_ids array<int>,
    loss_mask array<boolean>, turns array<struct<role: string, first_token: int, n_tokens: int>>"""
_AUDIT_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint,
    loss_sha256 string, formatted_chars bigint, n_tokens bigint, loss_tokens bigint"""
_PART_AUDIT_SCHEMA = (
    f"{_AUDIT_SCHEMA}, part bigint, whole boolean, transcript binary, learned binary"
)
_DIGEST_SOURCE_COLUMNS = {"turns_sha256": "transcript", "loss_sha256": "learned"}
_SIZE_COLUMNS = "n_turns", "loss_chars", "formatted_chars", "n_tokens", "loss_tokens"
_TURN_PATTERN = re.compile(
    "(.*?)".join(map(re.escape, (START, SEPARATOR, END))), re.DOTALL
)
# Equivalent to SPLIT_PATTERN, but consumes very long whitespace runs in chunks because the regex
# engine's backtracking stack is limited to a million entries.
_CHAT_SPLIT_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)", r"(?:\s{128})*\s+(?!\S)")
_PER_TOKEN_COLUMNS = "token_ids", "loss_mask"
_ROWS_PER_BATCH = 64


def escape(text: str) -> str:
    """Escape text so that it cannot contain a special token."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Apply the chat template, returning the result and the UTF-8 byte span of each turn's text."""
    rendered_turns, spans, offset = [], [], 0
    for role, text in turns:
        header = f"{START}{escape(role)}{SEPARATOR}".encode()
        body = escape(text).encode()
        spans.append((offset + len(header), offset + len(header) + len(body)))
        rendered_turns.append(header + body + f"{END}\n".encode())
        offset += len(rendered_turns[-1])
    return b"".join(rendered_turns).decode(), spans


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse the text produced by :func:`render` back into ``(role, text)`` pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


@dataclass(frozen=True)
class ChatFormatter:
    """Conversation formatter with a broadcast vocabulary and loss mask settings.

    The loss covers the texts of ``trained_roles`` and, with ``train_on_end``, their end tokens.
    """

    pieces: Broadcast
    trained_roles: Sequence[str] = ("assistant",)
    train_on_end: bool = False

    @classmethod
    def load(cls, spark: SparkSession, path: str, **options) -> ChatFormatter:
        """Read a byte-level vocabulary from a local ``.tiktoken`` file.

        The id after the last rank is reserved for an end-of-text token. The next three ids are
        assigned to the start, separator and end tokens.
        """
        limit_arrow_batch_size(spark)
        return cls(spark.sparkContext.broadcast(read_pieces(path)), **options)

    def format(self, turns: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
        """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to training examples.

        Returns ``conv_id``, ``part``, the ``formatted`` text, its ``token_ids``, a ``loss_mask`` of
        the same length, and the token span of each of its ``turns``. A conversation is one row,
        part 0 and flagged ``whole``, unless it exceeds ``part_chars``. Longer ones are split at
        turn boundaries and distributed across tasks; concatenating the parts in ascending order
        gives exactly the text, tokens and mask of the full conversation.

        Turns are ordered by number, nulls last, then by role and text. Duplicate rows are kept as
        separate turns. A null role or text is treated as empty, rows with a null id form one
        conversation, and other columns are ignored. Texts are never split or truncated, and an
        empty table gives an empty result.
        """
        schema = StructType.fromDDL(_FORMATTED_SCHEMA)

        def format_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokenizer = _Tokenizer(self.pieces.value)
            rows = (
                row | self._encode(tokenizer, row["turns"]) for row in _rows(batches)
            )
            return _to_record_batches(rows, schema)

        return _group_turns_into_parts(turns, part_chars).mapInArrow(
            format_parts, schema
        )

    def audit(self, examples: DataFrame) -> DataFrame:
        """Summarise the output of :meth:`format` as one row of sizes and digests per conversation.

        ``turns_sha256`` covers each turn's role and text, each followed by a newline, as parsed
        from the formatted text. ``loss_chars`` and ``loss_sha256`` cover the decoded, unescaped
        text of the tokens selected by the loss mask. Examples are processed before the shuffle, so
        single-part conversations shuffle only sizes and digests. Partial digests cannot be merged,
        so the texts of a multi-part conversation stream through one task, one batch at a time.
        """
        schema = StructType.fromDDL(_PART_AUDIT_SCHEMA)

        def audit_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokenizer = _Tokenizer(self.pieces.value)
            return _to_record_batches(
                (_audit_part(tokenizer, part) for part in _rows(batches)), schema
            )

        return _merge_part_audits(
            examples.drop("turns").mapInArrow(audit_parts, schema)
        )

    def _encode(self, tokenizer: _Tokenizer, turns: list[dict]) -> dict:
        formatted, spans = render((turn["role"], turn["text"]) for turn in turns)
        ids, offsets = tokenizer.encode(formatted)
        byte_starts, byte_ends = zip(*spans)
        token_starts = np.searchsorted(offsets[1:], byte_starts, "right").tolist()
        token_stops = np.searchsorted(offsets[:-1], byte_ends, "left").tolist()
        mask, turn_spans = np.zeros(len(ids), bool), []
        for turn, start, stop in zip(turns, token_starts, token_stops):
            mask[start : stop + self.train_on_end] = turn["role"] in self.trained_roles
            turn_spans.append((turn["role"], start, stop - start))
        return dict(
            formatted=formatted, token_ids=ids, loss_mask=mask, turns=turn_spans
        )


class _Tokenizer:
    """Byte-level tokenizer with the three chat markers as special tokens."""

    def __init__(self, pieces: Sequence[bytes]):
        ranks = {piece: rank for rank, piece in enumerate(pieces)}
        special_tokens = {
            text: n for n, text in enumerate((START, SEPARATOR, END), len(pieces) + 1)
        }
        self._lengths = np.array([*map(len, pieces), 0, *map(len, special_tokens)])
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=_CHAT_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and their starting byte offsets, followed by the final end offset."""
        ids = self._encoding.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )
        return ids, lengths_to_offsets(self._lengths[ids])

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text. The tokens must form complete UTF-8 characters."""
        return self._encoding.decode(ids.tolist(), errors="strict")


def _group_turns_into_parts(turns: DataFrame, part_chars: int) -> DataFrame:
    """Group each conversation's sorted ``turns`` into parts of ``part_chars`` by start offset."""
    sort_columns = ["unnumbered", "turn", "role", "text"]
    normalized = turns.select(
        col("conv_id").cast("bigint"),
        isnull("turn").alias("unnumbered"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    turn_chars = length("role") + length("text") + len(START + SEPARATOR + END)
    conversations = OrderedGroups.of(normalized, ["conv_id"], sort_columns)
    with_offsets = conversations.with_columns(
        end=running_sum(turn_chars), total=group_total(turn_chars)
    ).rows()
    part = floor((col("end") - turn_chars) / part_chars).alias("part")
    is_whole = (F.sum(turn_chars) == F.max("total")).alias("whole")
    sorted_turns = sort_array(collect_list(struct(*sort_columns))).alias("turns")
    return with_offsets.groupBy("conv_id", part).agg(is_whole, sorted_turns)


def _audit_part(tokenizer: _Tokenizer, part: dict) -> dict:
    """Return a part's sizes, plus its digests if it is ``whole`` or the bytes to hash otherwise."""
    turns = parse_turns(part["formatted"])
    ids = part["token_ids"]
    mask = part["loss_mask"]
    loss_spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
        -1, 2
    )
    loss_text = "".join(
        unescape(tokenizer.decode(ids[start:stop])) for start, stop in loss_spans
    )
    row = part | dict(
        n_turns=len(turns),
        loss_chars=len(loss_text),
        formatted_chars=len(part["formatted"]),
        n_tokens=len(ids),
        loss_tokens=np.count_nonzero(mask),
        transcript="".join(f"{role}\n{text}\n" for role, text in turns).encode(),
        learned=loss_text.encode(),
    )
    if not part["whole"]:
        return row | dict.fromkeys(_DIGEST_SOURCE_COLUMNS)
    digests = {
        name: hashlib.sha256(row[source]).hexdigest()
        for name, source in _DIGEST_SOURCE_COLUMNS.items()
    }
    return row | digests | dict.fromkeys(_DIGEST_SOURCE_COLUMNS.values())


def _merge_part_audits(parts: DataFrame) -> DataFrame:
    """Merge the per-part results of :func:`_audit_part` into one row per conversation."""
    schema = StructType.fromDDL(_AUDIT_SCHEMA)

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_rows(batches), lambda part: part["conv_id"])
        return _to_record_batches(
            (
                {"conv_id": key, **_aggregate_sizes_and_digests(group)}
                for key, group in conversations
            ),
            schema,
        )

    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(merge_parts, schema)


def _aggregate_sizes_and_digests(parts: Iterable[dict]) -> dict:
    sizes = dict.fromkeys(_SIZE_COLUMNS, 0)
    digests = {name: hashlib.sha256() for name in _DIGEST_SOURCE_COLUMNS}
    for part in parts:
        if part["whole"]:
            return part
        for name in sizes:
            sizes[name] += part[name]
        for name, source in _DIGEST_SOURCE_COLUMNS.items():
            digests[name].update(part[source])
    return sizes | {name: digest.hexdigest() for name, digest in digests.items()}


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts. Per-token columns stay arrays, as in :func:`_to_record_batches`."""
    for batch in batches:
        for scalars in zip(*batch.columns):
            yield {
                name: (
                    np.asarray(scalar.values)
                    if name in _PER_TOKEN_COLUMNS
                    else scalar.as_py()
                )
                for name, scalar in zip(batch.schema.names, scalars)
            }


def _to_record_batches(
    rows: Iterable[dict], schema: StructType
) -> Iterator[pa.RecordBatch]:
    def build_column(values: list, field: pa.Field) -> pa.Array:
        if field.name in _PER_TOKEN_COLUMNS:
            return pa.ListArray.from_arrays(
                lengths_to_offsets(list(map(len, values))), np.concatenate(values)
            )
        return pa.array(values, field.type)

    fields = to_arrow_schema(schema)
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(
            {f.name: build_column([row[f.name] for row in chunk], f) for f in fields}
        )
