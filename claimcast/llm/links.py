"""Assign each row a duplicate class and a link count from the matches of a similarity join.

Both joins first collapse exact duplicates into an *original* with a ``copies`` count. Links between
originals are never materialized as rows: each task counts the links it finds and emits one spanning
edge per original, so the row count is linear rather than quadratic in near-duplicate cluster size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from claimcast.llm.components import connected_components
from claimcast.operators.lookups import join_lookup
from claimcast.sources.workspace import materialize, release

LINK_COUNTS_SCHEMA = "original bigint, id bigint, links bigint, anchor bigint"
_COUNTERS_PER_BATCH = 64


class LinkCounter:
    """Link counts and union-find state for rows with ``original``, ``id`` and ``copies``."""

    def __init__(self, batch: pa.RecordBatch):
        self._rows = batch.select(["original", "id"])
        self._copies = batch["copies"].to_numpy()
        self._links = np.zeros(len(batch), np.int64)
        self._roots = np.arange(len(batch))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the rows at these indices. Each link must be added only once."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        roots = self._roots
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots[:] = grandparents

    def result(self) -> pa.RecordBatch:
        """Return each linked row's link count and the minimum id in its component (``anchor``)."""
        ids = self._rows["id"].to_numpy()
        min_ids = ids.copy()
        np.minimum.at(min_ids, self._roots, ids)
        columns = [*self._rows.columns, self._links, min_ids[self._roots]]
        link_counts = pa.record_batch(columns, ["original", "id", "links", "anchor"])
        return link_counts.filter(self._links > 0)


def batch_link_counts(counters: Iterable[LinkCounter]) -> Iterator[pa.RecordBatch]:
    """Combine the mostly small counter results into larger batches to reduce transfer overhead."""
    return map(
        pa.concat_batches,
        batched(map(LinkCounter.result, counters), _COUNTERS_PER_BATCH),
    )


def deduplicate_by_digest(records: DataFrame, *payload_columns: str) -> DataFrame:
    """Materialize a row per ``digest``: a surrogate key, ``copies``, and the first id and payload.

    Records with a null id or digest are excluded from the similarity join.
    """
    first_record = F.min(struct("id", *payload_columns)).alias("first")
    groups = records.dropna(subset=["id", "digest"]).groupBy("digest")
    surrogate_key = monotonically_increasing_id().alias("original")
    deduped = groups.agg(first_record, count("*").alias("copies"))
    return materialize(deduped.select(surrogate_key, "digest", "copies", "first.*"))


def assign_duplicate_classes(
    records: DataFrame, originals: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Materialize ``records`` with ``n_links`` and ``class_id`` in place of ``digest``."""
    link_counts = materialize(link_counts)
    components = connected_components(link_counts, col("id"), col("anchor"))
    link_totals = link_counts.groupBy("original").agg(F.sum("links").alias("links"))
    class_lookup = materialize(
        originals.join(link_totals, "original", "left")
        .withColumn("n_links", zeroifnull("links") + col("copies") - 1)
        .filter("n_links > 0")
        .join(components, col("id") == col("vertex"), "left")
        .select("digest", "n_links", coalesce("component", "id").alias("class_id"))
    )
    records = records.withColumn("digest", when(isnotnull("id"), col("digest")))
    defaults = {
        "n_links": zeroifnull("n_links"),
        "class_id": coalesce("class_id", "id"),
    }
    assignments = join_lookup(
        records, class_lookup, ["digest"], row_id="id"
    ).withColumns(defaults)
    assignments = materialize(assignments.drop("digest"))
    release(link_counts, components, class_lookup)
    return assignments
