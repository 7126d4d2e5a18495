"""Tests for stratified splits: exact sizes, randomization and independence from data layout."""

import itertools
from collections import Counter

import pytest

from claimcast.plans import labelling, labelling_sql
from tests.awkward_data import generate_edge_case_tables
from tests.support import LARGE_INPUT_SETTINGS, run_sql, settings, write_tables

JOBS = [labelling.stratified_holdout_split, labelling.stratified_cv_folds]


def test_holdout_split_is_proportional_across_classes_and_id_ranges(spark, sample_dir):
    rows = sorted(labelling.stratified_holdout_split(spark, sample_dir).collect())
    for label in (0, 1):
        sizes = Counter(row.split for row in rows if row.label == label)
        assert abs(sizes["test"] - 0.2 * sizes.total()) <= 0.5
        assert abs(sizes["validation"] - 0.2 * (sizes.total() - sizes["test"])) <= 0.5
    for half in (rows[: len(rows) // 2], rows[len(rows) // 2 :]):
        assert 0.17 < sum(row.split == "test" for row in half) / len(half) < 0.23


def test_cv_folds_are_balanced_and_randomized(spark, sample_dir):
    rows = labelling.stratified_cv_folds(spark, sample_dir).collect()
    for label in (0, 1):
        sizes = Counter(row.fold for row in rows if row.label == label)
        assert sorted(sizes) == [0, 1, 2, 3, 4]
        assert max(sizes.values()) - min(sizes.values()) <= 1
    folds = [
        row.fold for row in sorted(rows, key=lambda row: (row.label, row.claim_id))
    ]
    assert 0.17 < sum(a == b for a, b in itertools.pairwise(folds)) / len(folds) < 0.23


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_split_is_independent_of_row_order_and_partitioning(
    spark, awkward_dir, tmp_path, job
):
    rows = sorted(job(spark, awkward_dir).collect())
    reordered_dir = write_tables(
        tmp_path, files=5, claims=generate_edge_case_tables()["claims"][::-1]
    )
    with settings(spark, {**LARGE_INPUT_SETTINGS, "spark.sql.shuffle.partitions": "3"}):
        assert sorted(job(spark, reordered_dir).collect()) == rows
    labelled_rows = run_sql(labelling_sql.NEXT_CLAIM_LABELS, awkward_dir).to_pylist()
    expected = sorted(
        (row["claim_id"], row["target_claim_next_3m"]) for row in labelled_rows
    )
    assert [row[:2] for row in rows] == expected
