import math

import numpy as np
import pytest

from claimcast.llm.jobs import embedding_duplicates
from claimcast.llm.jobs_sql import COSINE_COMPONENTS
from claimcast.llm.range_join import cosine_range_join, cells_within_radius
from tests.llm.support import (
    brute_force_connected_components,
    read_table_rows,
    create_dataframe,
)
from tests.support import assert_matches_sql

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("dimension, min_cosine", [(3, 0.99), (8, 0.9)])
def test_range_join_matches_brute_force_across_cells_and_blocks(
    spark, dimension, min_cosine
):
    rng = np.random.default_rng(dimension)
    scattered = rng.normal(size=(400, dimension))
    cluster = scattered[0] + 0.01 * rng.normal(size=(150, dimension))
    vectors = rng.permutation(
        np.concatenate([scattered, cluster, scattered[[1] * 60], 3 * scattered[:20]])
    )
    cosines = l2_normalize(vectors) @ l2_normalize(vectors).T
    expected = brute_force_connected_components(
        range(len(vectors)), lambda a, b: cosines[a, b] >= min_cosine
    )
    vectors_df = create_dataframe(
        spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    actual = cosine_range_join(
        vectors_df, min_cosine=min_cosine, block_rows=32
    ).collect()
    assert {row.vec_id: (row.n_links, row.component_id) for row in actual} == expected
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_clustered_vectors_are_not_replicated_to_other_cells():
    pivots, cell_ids = np.eye(16), np.arange(160) % 16
    points = l2_normalize(
        pivots[cell_ids] + 0.02 * np.random.default_rng(0).normal(size=(160, 16))
    )
    assert (
        cells_within_radius(points, cell_ids, pivots, math.sqrt(0.2))
        == pivots[cell_ids]
    ).all()


def test_handles_edge_case_vectors_and_near_threshold_cosines(spark, either_plan):
    def unit_vector(cosine, sign):
        return [cosine, sign * math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ] * 2
    rows = [
        (1, [1e300, 0.0]),
        (2, unit_vector(0.9 + 1e-12, 1)),
        (3, unit_vector(0.9 - 1e-12, -1)),
        (4, [1.0, 0.0, 0.0]),
    ]
    rows += [(5, [-1e-300, 0.0])] * 2 + [
        (None, [1e300, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    conflicting_columns_df = create_dataframe(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "0 AS n_links", "'x' AS vector", "1 AS id"
    )
    expected = [(1, 1, 1, True), (2, 1, 1, False), (5, 1, 5, True), (5, 1, 5, True)]
    expected += [(n, 0, n, True) for n in (3, 4, None, *range(10, 22))]
    actual = map(tuple, cosine_range_join(conflicting_columns_df).collect())
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_embedding_duplicates_matches_reference_sql(spark, sample_dir, tmp_path):
    vectors = np.array(
        [row["embedding"] for row in read_table_rows(sample_dir, "embeddings")]
    )
    perturbed = vectors[np.arange(90) % 30] + 0.05 * np.random.default_rng(0).normal(
        size=(90, 64)
    )
    rows = list(enumerate(np.concatenate([vectors, perturbed]).tolist()))
    embeddings_df = create_dataframe(
        spark, rows, "vec_id bigint, embedding array<float>"
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_matches_sql(
        embedding_duplicates(spark, str(tmp_path)), COSINE_COMPONENTS, tmp_path
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        cosine_range_join(create_dataframe(spark, [], VECTORS_SCHEMA)).collect() == []
    )
