"""Utilities for iterating over a task's Arrow batches in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Intermediate arrays use tens of bytes per character, so texts are processed in slices this size.
SLICE_BYTES = 1 << 19

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

TextSlices = Iterator[list[str]]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already sets a limit. Does not affect results.

    Long texts fill Spark's default of 64 MiB, and a task holds several copies of each batch in
    off-heap memory.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> TextSlices:
    """Yield texts in order, in slices of about ``max_bytes``, without splitting any text.

    Nulls become empty strings, and invalid UTF-8 is decoded as the replacement character.
    """
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = lengths_to_offsets(pc.binary_length(raw).to_numpy() + 1)
    start = 0
    while start < len(raw):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield [text.decode(errors="replace") for text in raw[start:stop].to_pylist()]
        start = stop


def iter_row_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slice ``text`` with :func:`iter_text_slices`, pairing each slice with its other columns."""
    for batch in batches:
        other_columns = batch.drop_columns("text")
        start = 0
        for texts in iter_text_slices(batch["text"]):
            yield other_columns.slice(start, len(texts)), texts
            start += len(texts)


def map_texts(
    text: Column | str,
    func: Callable[[TextSlices], Iterator[pa.Array]],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes a task's text slices and yields an array per slice.

    ``func`` must be deterministic. The UDF is marked nondeterministic only to stop Spark from
    inlining and re-evaluating it in filters or on each field access.
    """

    def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(
            texts for column in columns for texts in iter_text_slices(column, max_bytes)
        )

    return arrow_udf(apply, return_type).asNondeterministic()(text)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by integer ``keys``, yielding complete groups and their offsets."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch]) if pending else batch
        key_changed = np.any(
            [np.diff(rows[key].to_numpy()) != 0 for key in keys], axis=0
        )
        offsets = np.flatnonzero(np.r_[True, key_changed])
        if len(offsets) > 1:
            yield rows.slice(0, offsets[-1]), offsets
        pending = [rows.slice(offsets[-1])]
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per group from batches sorted by integer ``keys``."""
    for rows, offsets in align_batches_to_groups(batches, keys):
        for start, stop in pairwise(offsets.tolist()):
            yield rows.slice(start, stop - start)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_matching_indices(
    query_keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``query_keys`` and ``sorted_keys`` of every pair of equal values."""
    starts = np.searchsorted(sorted_keys, query_keys)
    counts = np.searchsorted(sorted_keys, query_keys, "right") - starts
    return np.repeat(np.arange(len(query_keys)), counts), concat_ranges(starts, counts)
