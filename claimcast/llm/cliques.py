"""Count the links within a large group of near-duplicates without pairwise comparisons.

Jaccard distance is a metric, so by the triangle inequality all sets within half the distance
threshold of a pivot are linked to each other. They form a *clique*, whose links can be counted
directly. This takes one exact comparison per member, whereas the join would take one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from claimcast.llm.links import LINK_COUNTS_SCHEMA
from claimcast.llm.words import iter_shingle_sets
from claimcast.operators.lookups import broadcast_if_small, join_lookup
from claimcast.sources.tables import create_local_dataframe
from claimcast.sources.workspace import materialize, release


def find_cliques(
    subtree_members: DataFrame,
    originals: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: float,
) -> DataFrame:
    """Materialize one row per member, with its ``clique`` and its link count within that clique.

    ``subtree_members`` maps each ``original`` to each large ``subtree`` containing it and that
    subtree's number of ``leaves``. An original belongs to at most one clique.
    """
    if subtree_members.isEmpty():
        return create_local_dataframe(
            subtree_members.sparkSession, [], f"{LINK_COUNTS_SCHEMA}, clique bigint"
        )
    assignments = _assign_pivots(
        subtree_members, originals.select("original", "id", "copies", "doc")
    )
    pivots = assignments.select(col("pivot").alias("original")).distinct()
    pivots = materialize(
        assignments.join(pivots, "original").selectExpr("original AS pivot", "doc")
    )
    pivot_texts = texts.join(broadcast_if_small(pivots), "doc").selectExpr(
        "pivot", "text AS centre"
    )
    pivot_texts = materialize(pivot_texts.dropDuplicates(["pivot"]))

    candidates = texts.join(broadcast_if_small(assignments), "doc")
    pairs = join_lookup(
        candidates,
        pivot_texts,
        ["pivot"],
        "inner",
        row_id="original",
        same_keys=assignments,
    )
    pairs = pairs.selectExpr(
        "original", "id", "copies", "pivot AS clique", "text", "centre"
    )
    filter_batches = partial(_filter_near_pivot, shingle_words, (1 + threshold) / 2)
    near_pivot = pairs.mapInArrow(filter_batches, pairs.drop("text", "centre").schema)
    members = materialize(near_pivot.distinct())
    release(assignments, pivots, pivot_texts)

    aggregates = F.sum("copies").alias("total"), F.min("id").alias("anchor")
    totals = materialize(members.groupBy("clique").agg(*aggregates))
    link_counts = join_lookup(members, totals, ["clique"], "inner", row_id="original")
    link_counts = link_counts.selectExpr(
        "original", "id", "total - copies AS links", "anchor", "clique"
    )
    cliques = materialize(link_counts.filter("links > 0"))
    release(members, totals)
    return cliques


def _assign_pivots(subtree_members: DataFrame, originals: DataFrame) -> DataFrame:
    """Materialize each subtree member with its ``pivot``, the most central set in its subtrees.

    Near-duplicates with fewer edits fall into large subtrees more often, so total subtree size is
    a proxy for centrality. The choice of pivot affects only performance.
    """
    centrality = subtree_members.groupBy("original").agg(
        F.sum("leaves").alias("company")
    )
    most_central = F.max(struct("company", "original")).alias("best")
    subtree_pivots = materialize(
        subtree_members.join(centrality, "original")
        .groupBy("subtree")
        .agg(most_central)
    )
    candidates = join_lookup(
        subtree_members, subtree_pivots, ["subtree"], "inner", row_id="original"
    )
    pivots = candidates.groupBy("original").agg(
        F.max("best")["original"].alias("pivot")
    )
    assignments = materialize(pivots.join(originals, "original"))
    release(subtree_pivots)
    return assignments


def _filter_near_pivot(
    shingle_words: int, least: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def is_near_pivot(shingles: np.ndarray, pivot: np.ndarray) -> bool:
        overlap = np.count_nonzero(
            pivot.take(np.searchsorted(pivot, shingles), mode="clip") == shingles
        )
        return overlap / (len(shingles) + len(pivot) - overlap) > least

    for batch in batches:
        shingle_sets = (
            iter_shingle_sets(batch[name], shingle_words) for name in ("text", "centre")
        )
        mask = np.fromiter(map(is_near_pivot, *shingle_sets), bool)
        yield batch.drop_columns(["text", "centre"]).filter(mask)
