"""Link similar embeddings using an exact cosine range join.

For unit vectors, cosine similarity of at least ``c`` is equivalent to Euclidean distance of at most
``r = sqrt(2 - 2c)``. Each vector is assigned to the Voronoi cell of its nearest pivot. If ``x``,
assigned to ``p``, links to ``y``, assigned to ``q``, the triangle inequality gives
``d(x, q) <= d(y, q) + r <= d(y, p) + r <= d(x, p) + 2r``, and likewise for ``y``. Both also lie
within ``r`` of the hyperplane between the pivots. A vector is therefore replicated to the boundary
with another cell only if it satisfies these bounds. Each cell and each boundary is then joined
independently, with no missed or duplicate links.

Large cells are split into blocks so that a task holds at most two blocks at a time (a tile). The
bounds prune well when embeddings are clustered. For uniformly distributed high-dimensional vectors,
no exact method can prune, and the cost is quadratic in the row count.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from claimcast.functions.columns import named
from claimcast.llm.batches import iter_groups, concat_ranges
from claimcast.llm.links import (
    LINK_COUNTS_SCHEMA,
    LinkCounter,
    assign_duplicate_classes,
    deduplicate_by_digest,
    batch_link_counts,
)
from claimcast.llm.words import mix64
from claimcast.session import get_shuffle_partitions
from claimcast.sources.workspace import materialize, release

MIN_COSINE = 0.9
MIN_BLOCK_ROWS, BLOCK_ROWS = 512, 8192
# Caps the total number of pivot vector components that are collected and broadcast.
MAX_PIVOT_VALUES = 1 << 22

_TILE_KEYS = "dimension", "low", "high"
_CHUNK_ROWS = 128
# Tolerances well above the rounding error of a float64 distance and a float32 cosine, respectively.
_DISTANCE_SLACK, _SCREENING_SLACK = 1e-6, 1e-3

Batches = Iterator[pa.RecordBatch]


def cosine_range_join(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    min_cosine: float = MIN_COSINE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the integer id, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two rows are linked if their double-precision cosine similarity is at least ``min_cosine``.
    ``n_links`` counts a row's direct links, including exact duplicates. ``component_id`` is the
    smallest id in the connected component, and the row with that id is marked ``kept``.

    Rows with a null id have no links, nor do vectors that are null, empty, all zero or contain a
    null or non-finite value. Vectors of different dimensions never link. Repeated rows count as
    duplicates, rows with the same id share a component, and other columns are ignored. Empty input
    returns an empty result.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    spark = embeddings.sparkSession
    sc = embeddings.sparkSession.sparkContext
    hashed = _with_digests(embeddings, id_column, vector_column)
    deduplicated = deduplicate_by_digest(hashed, "vector")
    row_count, max_dimension = deduplicated.agg(
        count("*"), F.max(size("vector"))
    ).first()
    block_rows = min(
        block_rows,
        _block_size_for_parallelism(row_count, get_shuffle_partitions(spark)),
    )
    pivots = sc.broadcast(
        _choose_pivots(deduplicated, row_count, max_dimension, block_rows)
    )

    vectors = deduplicated.select("original", "id", "copies", "vector")
    base_schema = f"{vectors.schema.toDDL()}, dimension bigint"
    assigned = materialize(
        vectors.mapInArrow(
            partial(_assign_nearest_pivots, pivots), f"{base_schema}, home bigint"
        )
    )
    blocks = sc.broadcast(_count_blocks(assigned, pivots.value, block_rows))
    replicate = partial(
        _replicate_to_tiles,
        pivots,
        blocks,
        math.sqrt(2 - 2 * min_cosine) + _DISTANCE_SLACK,
    )
    tiles = assigned.mapInArrow(
        replicate, f"{base_schema}, block bigint, low bigint, high bigint"
    )
    tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, "block")
    link_counts = tiles.mapInArrow(partial(_join_tiles, min_cosine), LINK_COUNTS_SCHEMA)

    classes = assign_duplicate_classes(hashed.drop("vector"), deduplicated, link_counts)
    release(deduplicated, assigned)
    return classes.select(
        col("id").alias(id_column),
        "n_links",
        col("class_id").alias("component_id"),
        col("id").eqNullSafe(col("class_id")).alias("kept"),
    )


def _with_digests(
    embeddings: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``id``, ``vector`` and a 128-bit ``digest``, set only for finite, nonzero vectors."""
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    is_valid = expr(f"{is_finite} AND exists(vector, x -> x != 0)")
    digest = array(*(xxhash64(lit(seed), "vector") for seed in range(2)))
    columns = named(id_column).cast("bigint").alias("id"), named(vector_column).alias(
        "vector"
    )
    return embeddings.select(*columns).withColumn("digest", when(is_valid, digest))


def _block_size_for_parallelism(row_count: int, num_tasks: int) -> int:
    """Return a block size that gives each task a few block pairs."""
    return max(MIN_BLOCK_ROWS, math.ceil(row_count / math.sqrt(4 * num_tasks)))


def _choose_pivots(
    deduplicated: DataFrame, row_count: int, max_dimension: int | None, block_rows: int
) -> dict[int, np.ndarray]:
    """Sample unit-length pivots, keyed by dimension, so a typical cell fills most of a block."""
    if not row_count:
        return {}
    num_pivots = math.ceil(
        min(1.5 * row_count / block_rows, MAX_PIVOT_VALUES / max_dimension)
    )
    is_sampled = pmod(xxhash64("digest"), lit(row_count)) < 2 * num_pivots + 16
    by_dimension = defaultdict(list)
    for row in (
        deduplicated.filter(is_sampled)
        .orderBy("digest")
        .limit(num_pivots)
        .select("vector")
        .collect()
    ):
        by_dimension[len(row.vector)].append(row.vector)
    return {
        dim: _normalize_vectors(_rescale_vectors(np.array(vectors, float)))
        for dim, vectors in by_dimension.items()
    }


def _count_blocks(
    assigned: DataFrame, pivots: dict, block_rows: int
) -> dict[int, np.ndarray]:
    """Return each cell's block count, keyed by dimension. Collects one row per cell."""
    blocks: dict[int, np.ndarray] = {}
    for dimension, cell_id, row_count in (
        assigned.groupBy("dimension", "home").count().collect()
    ):
        if dimension not in blocks:
            blocks[dimension] = np.zeros(len(_get_pivots(pivots, dimension)), np.int64)
        blocks[dimension][cell_id] = math.ceil(row_count / block_rows)
    return blocks


def _assign_nearest_pivots(pivots: Broadcast, batches: Batches) -> Batches:
    for dimension, chunk in _iter_chunks_by_dimension(batches):
        cell_ids = (
            _normalize_vectors(_to_matrix(chunk))
            @ _get_pivots(pivots.value, dimension).T
        ).argmax(axis=1)
        yield _with_columns(
            chunk, dimension=np.full(len(chunk), dimension), home=cell_ids
        )


def _replicate_to_tiles(
    pivots: Broadcast, blocks: Broadcast, radius: float, batches: Batches
) -> Batches:
    """Replicate each vector to every tile that pairs its block with a block of a cell in range."""
    for dimension, chunk in _iter_chunks_by_dimension(batches):
        cell_ids = chunk["home"].to_numpy()
        block_counts = blocks.value[dimension]
        offsets = np.cumsum(block_counts) - block_counts
        hashes = (mix64(chunk["original"].to_numpy().view(np.uint64)) >> 1).view(
            np.int64
        )
        source_blocks = offsets[cell_ids] + hashes % block_counts[cell_ids]
        points = _normalize_vectors(_to_matrix(chunk))
        row_indices, cells = np.nonzero(
            cells_within_radius(
                points, cell_ids, _get_pivots(pivots.value, dimension), radius
            )
        )
        row_indices = np.repeat(row_indices, block_counts[cells])
        target_blocks = concat_ranges(offsets[cells], block_counts[cells])
        for start in range(0, len(row_indices), BLOCK_ROWS):
            batch_slice = slice(start, start + BLOCK_ROWS)
            block_pair = (
                source_blocks[row_indices[batch_slice]],
                target_blocks[batch_slice],
            )
            replicas = chunk.drop_columns("home").take(row_indices[batch_slice])
            yield _with_columns(
                replicas,
                block=block_pair[0],
                low=np.minimum(*block_pair),
                high=np.maximum(*block_pair),
            )


def cells_within_radius(
    points: np.ndarray, cell_ids: np.ndarray, pivots: np.ndarray, radius: float
) -> np.ndarray:
    """Return a mask of the cells that may contain a neighbor within ``radius`` of each unit vector."""
    sq_distances = _squared_distances(points, pivots)
    nearest_sq_distances = sq_distances[np.arange(len(points)), cell_ids, None]
    within_triangle_bound = (
        np.sqrt(sq_distances) - np.sqrt(nearest_sq_distances) <= 2 * radius
    )
    pivot_distances = (
        np.sqrt(_squared_distances(pivots[cell_ids], pivots)) + _DISTANCE_SLACK
    )
    return within_triangle_bound & (
        sq_distances - nearest_sq_distances <= 2 * radius * pivot_distances
    )


def _join_tiles(min_cosine: float, batches: Batches) -> Batches:
    return batch_link_counts(
        _join_tile(tile, min_cosine) for tile in iter_groups(batches, _TILE_KEYS)
    )


def _join_tile(tile: pa.RecordBatch, min_cosine: float) -> LinkCounter:
    """Join a tile's two blocks, or self-join its single block. Uses float32 only to prefilter."""
    link_counter = LinkCounter(tile)
    vectors = _to_matrix(tile)
    norms = np.linalg.norm(vectors, axis=1)
    unit_f32 = _normalize_vectors(vectors).astype(np.float32)
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    low_block_size = int(np.searchsorted(tile["block"].to_numpy(), low, "right"))
    for start in range(0, low_block_size, _CHUNK_ROWS):
        right_start = start if low == high else low_block_size
        chunk = unit_f32[start : min(start + _CHUNK_ROWS, low_block_size)]
        is_candidate = chunk @ unit_f32[right_start:].T >= min_cosine - _SCREENING_SLACK
        left = start + np.flatnonzero(is_candidate.any(axis=1))
        right = right_start + np.flatnonzero(is_candidate.any(axis=0))
        cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        rows, columns = np.nonzero((cosines >= min_cosine) & (left[:, None] < right))
        link_counter.add(left[rows], right[columns])
    return link_counter


def _iter_chunks_by_dimension(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(dimension, chunk)`` for small chunks of rows with the same vector dimension."""
    for batch in batches:
        dimensions = batch["vector"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions).tolist():
            rows = batch.filter(dimensions == dimension)
            for start in range(0, len(rows), _CHUNK_ROWS):
                yield dimension, rows.slice(start, _CHUNK_ROWS)


def _get_pivots(pivots: dict[int, np.ndarray], dimension: int) -> np.ndarray:
    """Return the pivots for a dimension, falling back to a single cell if none were sampled."""
    return pivots[dimension] if dimension in pivots else np.eye(1, dimension)


def _with_columns(batch: pa.RecordBatch, **columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        [*batch.columns, *columns.values()], [*batch.schema.names, *columns]
    )


def _to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return _rescale_vectors(
        batch["vector"].flatten().to_numpy().astype(float).reshape(len(batch), -1)
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rescale by powers of two, which is exact, to avoid overflow or underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _squared_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.maximum(2 - 2 * points @ pivots.T, 0)
