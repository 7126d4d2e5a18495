"""Connected components using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from claimcast.operators.lookups import join_lookup
from claimcast.sources.workspace import materialize, release


def connected_components(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Materialize each ``vertex`` with its ``component``, the smallest vertex reachable from it.

    The smallest vertex of each component has no row. Edges are undirected; self-loops, duplicates
    and edges with a null endpoint are ignored.

    In each iteration, every vertex takes its smallest neighbour as its parent. The parent edge is
    then shortcut to the grandparent, and every other edge is rewired to its endpoints' parents (Liu
    and Tarjan, 2019). Path lengths halve, the edge count never grows, and the graph converges to
    stars. Parents use partial aggregation and the joins are salted, so high-degree vertices cause
    no skew. Each iteration is materialized in the shared directory and releases the previous one.
    """
    current_edges = _canonicalize_edges(edges, src, dst)
    while True:
        parents = materialize(
            current_edges.groupBy("vertex").agg(F.min("target").alias("component"))
        )
        target_parents = parents.toDF("target", "above")
        joined = join_lookup(current_edges, parents, ["vertex"], row_id="target")
        joined = join_lookup(
            joined, target_parents, ["target"], row_id="vertex", same_keys=current_edges
        )
        is_parent_edge = col("target") == col("component")
        if joined.filter(~is_parent_edge | isnotnull("above")).isEmpty():
            release(current_edges)
            return parents
        next_src = when(is_parent_edge, col("vertex")).otherwise(col("component"))
        next_edges = _canonicalize_edges(joined, next_src, coalesce("above", "target"))
        release(current_edges, parents)
        current_edges = next_edges


def _canonicalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("vertex"), least(src, dst).alias("target")
    return materialize(edges.filter(src != dst).select(*endpoints).distinct())
