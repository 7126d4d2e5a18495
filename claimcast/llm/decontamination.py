"""Detect benchmark items in training documents using SimHash over sliding windows.

For each item size, a window of that size starts at every word of a document. Its SimHash is looked
up in the item index, and each candidate within the Hamming radius is verified using the exact
weighted Jaccard similarity of the two bags of shingles. Shingles are weighted by the length of
their words, which downweights function words.

Most windows are pruned before fingerprinting: if too little of their weight comes from shingles
found in any item of that size, verification cannot succeed. Pruning does not affect results.

The benchmark is broadcast, so documents are scanned once and not shuffled. A benchmark too large
to broadcast is split into blocks; each extra block costs a scan, plus one join for all their
matches.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from claimcast.llm.batches import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    find_matching_indices,
    map_texts,
    concat_ranges,
    iter_text_slices,
)
from claimcast.llm.documents import select_keyed_texts, unpack_rows, join_doc_results
from claimcast.llm.simhash import HammingIndex, compute_fingerprints
from claimcast.llm.words import Words
from claimcast.sources.workspace import materialize, release

# Characters of benchmark text to collect, index and broadcast at once. Each block costs one corpus
# scan.
BLOCK_CHARS = 8_000_000
MAX_WORD_WEIGHT = 12

_MATCH_SPAN_FIELDS = [
    (name, pa.int64()) for name in ("item_id", "first_char", "n_chars")
]
_MATCHES_TYPE = pa.list_(pa.struct([*_MATCH_SPAN_FIELDS, ("similarity", pa.float64())]))
_FILTER_BITS = 22


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a window to a benchmark item.

    A copy that differs only in case, whitespace or punctuation has the same fingerprint as the item
    and is always found. Edits flip about 10 fingerprint bits at a similarity of 0.8, and 12 at
    0.7.
    """

    shingle_words: int = 3
    radius: int = 15
    min_similarity: float = 0.7

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.radius < 0
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError(f"cannot match by {self}")


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    matching: MatchConfig = MatchConfig(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return ``docs`` with the ``contaminated`` and ``matches`` columns added or replaced.

    ``benchmark`` has an integer ``item_id`` and a ``text``. A match is an ``item_id`` with its most
    similar window, the first on a tie: zero-based ``first_char``, ``n_chars`` and ``similarity``. A
    text shorter than an item is compared in full.

    On either side, texts that are null, empty or shorter than one shingle never match; an empty
    benchmark flags nothing. Duplicate items match once, duplicate documents each get the same
    result, and null ids are preserved. Texts are never truncated, and an empty table gives an
    empty result.
    """
    matched = _with_matches(
        docs, benchmark, id_column, text_column, matching, block_chars
    )
    return unpack_rows(
        matched, {"contaminated": size("matches") > 0, "matches": col("matches")}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Drop the rows that :func:`mark_contaminated` would flag, leaving the columns unchanged."""
    matched = _with_matches(
        docs, benchmark, id_column, text_column, matching, BLOCK_CHARS
    )
    return unpack_rows(matched.where(size("matches") == 0))


class ShingledTexts:
    """Shingles for a batch of texts, in text order, with their weights and character spans."""

    def __init__(self, texts: Sequence[str], shingle_words: int):
        words = Words.of(texts)
        hashes, offsets = words.shingles(shingle_words)
        counts = np.maximum(np.diff(words.bounds) - shingle_words + 1, 0)
        first_words = concat_ranges(words.bounds[:-1], counts)
        weight_cumsum = lengths_to_offsets(
            np.minimum(words.ends - words.starts, MAX_WORD_WEIGHT)
        )
        text_starts = np.repeat(words.origins[:-1], counts)
        self.bounds = lengths_to_offsets(counts)
        self.hashes = hashes[concat_ranges(offsets[:-1], counts)]
        self.weights = (
            weight_cumsum[first_words + shingle_words] - weight_cumsum[first_words]
        )
        self.first_chars = words.starts[first_words] - text_starts
        self.end_chars = words.ends[first_words + shingle_words - 1] - text_starts

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each shingle position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def bag(self, start: int, stop: int) -> Counter:
        """Return the total weight of each shingle in a window."""
        bag, window = Counter(), slice(start, stop)
        for shingle, weight in zip(
            self.hashes[window].tolist(), self.weights[window].tolist()
        ):
            bag[shingle] += weight
        return bag


class _ItemIndex:
    """Search index for one benchmark block. An item's size is its number of shingles."""

    def __init__(
        self, ids: list[int | None], texts: Sequence[str], matching: MatchConfig
    ):
        self._ids, self._matching = ids, matching
        self._items = items = ShingledTexts(texts, matching.shingle_words)
        sizes = np.diff(items.bounds)
        weights = np.diff(lengths_to_offsets(items.weights)[items.bounds])
        fingerprints = compute_fingerprints(
            items.hashes, items.weights, items.bounds[:-1], items.bounds[1:]
        )
        self._hamming = HammingIndex(fingerprints, sizes, matching.radius)
        self._lightest = np.full(sizes.max(initial=0) + 1, np.inf)
        np.minimum.at(self._lightest, sizes, weights)
        entries = np.unique(
            np.c_[items.hashes, np.repeat(sizes, sizes).astype(np.uint64)], axis=0
        )
        self._known = entries[:, 0].copy()
        self._known_sizes = entries[:, 1].astype(np.int64)
        self._may_be_known = np.zeros(1 << _FILTER_BITS, bool)
        self._may_be_known[self._known >> 64 - _FILTER_BITS] = True

    def matches(self, texts: Sequence[str]) -> pa.Array:
        """For each text, return the best match for every benchmark item it contains."""
        docs = ShingledTexts(texts, self._matching.shingle_words)
        starts, stops, sizes = self._windows(docs)
        fingerprints = compute_fingerprints(docs.hashes, docs.weights, starts, stops)
        doc_indices = docs.owners(starts).tolist()
        best = {}
        for window, item in self._hamming.search(fingerprints, sizes):
            start = starts[window]
            stop = stops[window]
            key = (doc_indices[window], item)
            window_bag = docs.bag(start, stop)
            item_bag = self._items.bag(*self._items.bounds[item : item + 2])
            overlap = (window_bag & item_bag).total()
            similarity = overlap / (window_bag.total() + item_bag.total() - overlap)
            if (
                similarity >= self._matching.min_similarity
                and similarity > best.get(key, [0])[-1]
            ):
                first_char = docs.first_chars[start]
                best[key] = (
                    self._ids[item],
                    first_char,
                    docs.end_chars[stop - 1] - first_char,
                    similarity,
                )
        matches_by_doc: list[list[tuple]] = [[] for _ in texts]
        for (doc_index, _), match in best.items():
            matches_by_doc[doc_index].append(match)
        return pa.array(matches_by_doc, _MATCHES_TYPE)

    def _windows(
        self, docs: ShingledTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, stop and item size of every window that could pass verification.

        A *hit* is a shingle that occurs in some item of a given size. Hits are sorted by a combined
        (size, position) key, so a prefix sum bounds the weight any window can share with an item.
        """
        threshold = self._matching.min_similarity
        stride = len(docs.hashes) + len(self._lightest)
        positions = np.flatnonzero(self._may_be_known[docs.hashes >> 64 - _FILTER_BITS])
        query_indices, entry_indices = find_matching_indices(
            docs.hashes[positions], self._known
        )
        hit_keys = np.sort(
            self._known_sizes[entry_indices] * stride + positions[query_indices]
        )
        sizes, positions = np.divmod(hit_keys, stride)
        hit_cumsum = lengths_to_offsets(docs.weights[positions])
        weight_cumsum = lengths_to_offsets(docs.weights)

        lookahead_weight = (
            hit_cumsum[np.searchsorted(hit_keys, hit_keys + sizes)] - hit_cumsum[:-1]
        )
        first_hits = np.flatnonzero(
            lookahead_weight / self._lightest[sizes] >= threshold
        )
        # Each window is generated from its first hit, so it must start after the previous hit.
        counts = np.minimum(
            np.diff(hit_keys, prepend=-stride)[first_hits], sizes[first_hits]
        )
        hits = np.repeat(first_hits, counts)
        starts = concat_ranges(positions[first_hits] - counts + 1, counts)
        sizes = sizes[hits]
        doc_indices = docs.owners(positions[hits])
        doc_starts = docs.bounds[doc_indices]
        doc_ends = docs.bounds[doc_indices + 1]
        in_bounds = (starts == doc_starts) | (
            (starts > doc_starts) & (starts + sizes <= doc_ends)
        )
        starts = starts[in_bounds]
        sizes = sizes[in_bounds]
        hits = hits[in_bounds]
        stops = np.minimum(starts + sizes, doc_ends[in_bounds])

        max_overlap = (
            hit_cumsum[np.searchsorted(hit_keys, sizes * stride + stops)]
            - hit_cumsum[hits]
        )
        min_union = np.maximum(
            weight_cumsum[stops] - weight_cumsum[starts], self._lightest[sizes]
        )
        is_candidate = max_overlap / min_union >= threshold
        return starts[is_candidate], stops[is_candidate], sizes[is_candidate]


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str,
    text_column: str,
    matching: MatchConfig,
    block_chars: int,
) -> DataFrame:
    """Return each input row packed into the struct ``row``, with its sorted ``matches``."""
    limit_arrow_batch_size(docs.sparkSession)
    items = (
        benchmark.select(col("item_id").cast("bigint"), "text")
        .where("text != ''")
        .distinct()
    )
    n_blocks = math.ceil(
        (items.agg(F.sum(length("text"))).first()[0] or 1) / block_chars
    )
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    first_block, *other_blocks = (
        items.where(block_id == block) for block in range(n_blocks)
    )
    if other_blocks:
        results = _scan(
            select_keyed_texts(docs, id_column, text_column), other_blocks, matching
        )
        packed = join_doc_results(docs, results, id_column, text_column)
        other_matches = coalesce("found", array())
    else:
        packed = docs.select(struct("*").alias("row"))
        other_matches = array()
    first_matches = _find_block_matches(col("row")[text_column], first_block, matching)
    return packed.select(
        "row", sort_array(array_union(first_matches, other_matches)).alias("matches")
    )


def _scan(
    texts: DataFrame, blocks: Sequence[DataFrame], matching: MatchConfig
) -> DataFrame:
    """Materialize the matches per ``doc`` as ``found``. A task holds one block at a time."""
    matches = (
        explode(_find_block_matches(col("text"), block, matching)).alias("m")
        for block in blocks
    )
    block_results = [materialize(texts.select("doc", match)) for match in matches]
    distinct_matches = collect_set("m").alias("found")
    matches_by_doc = materialize(
        reduce(DataFrame.union, block_results).groupBy("doc").agg(distinct_matches)
    )
    release(*block_results)
    return matches_by_doc


def _find_block_matches(
    text: Column, block: DataFrame, matching: MatchConfig
) -> Column:
    items = block.toArrow()
    item_texts = [
        item
        for chunk in iter_text_slices(items["text"].combine_chunks())
        for item in chunk
    ]
    index = _ItemIndex(items["item_id"].to_pylist(), item_texts, matching)
    return map_texts(
        text, partial(map, index.matches), from_arrow_type(_MATCHES_TYPE).simpleString()
    )
