"""Task planning tests and reference helpers for the distributed gradient boosting trainer."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from claimcast.operators.features import FeatureRoles
from claimcast.risk import shards
from claimcast.sources.workspace import materialize

ROLES = FeatureRoles(("a", "b", "noise"), ("kind",))
LEVELS = (3, 4, 5)
ROW_COUNT = 3_000


@pytest.fixture(scope="module")
def sample():
    """Generate three numeric features, one categorical (first level has no slot) and labels."""
    rng = np.random.default_rng(8)
    features = rng.normal(size=(ROW_COUNT, 3)).round(1)
    slots = rng.choice([-1, *LEVELS], ROW_COUNT)
    log_odds = 1.5 * features[:, 0] * (features[:, 1] > 0) + 1.5 * (slots == 4) - 1.5
    labels = rng.random(ROW_COUNT) < 1 / (1 + np.exp(-log_odds))
    return features, slots, labels.astype(int)


def assert_same_trees(actual, expected):
    for actual_tree, expected_tree in zip(actual, expected, strict=True):
        np.testing.assert_array_equal(actual_tree.splits, expected_tree.splits)
        np.testing.assert_array_equal(actual_tree.leaves, expected_tree.leaves)


def split(leaf_mask, split_masks, gradients, hessians):
    def score_split(masks):
        return sum((mask @ gradients) ** 2 / (mask @ hessians + 1) for mask in masks)

    candidates = [
        [leaf_mask & split_mask, leaf_mask & ~split_mask] for split_mask in split_masks
    ]
    valid_splits = [
        masks for masks in candidates if all(mask @ hessians >= 1 for mask in masks)
    ]
    return max([[leaf_mask], *valid_splits], key=score_split)


@pytest.mark.parametrize("models", [1, 2, 80])
@pytest.mark.parametrize("row_count", [1, 130_000, 10**7, 10**12])
def test_plan_tasks_bounds_shard_size_and_replication(row_count, models):
    for cores in (1, 8, 4000):
        shard_count, replicas = shards.plan_tasks(
            row_count, models, cores, shards.MIN_SHARD_ROWS
        )
        assert (
            row_count / shard_count <= shards.MAX_SHARD_ROWS and 1 <= replicas <= models
        )
        assert replicas == 1 or shard_count * replicas <= cores
