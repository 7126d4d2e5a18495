"""Tests for how training tasks are planned across shards and cores. All inputs are synthetic."""

import pickle

import numpy as np
import pytest

from claimcast.operators.features import FeatureRoles
from claimcast.risk import shards
from claimcast.sources.workspace import materialize

ROLES = FeatureRoles(tuple("abcdefgh"), ("kind",))
ROW_COUNT = 6_000


def test_tuning_parallelizes_across_models_when_rows_fit_in_one_shard():
    assert shards.plan_tasks(1_500_000, 80, 12, shards.MIN_SHARD_ROWS) == (1, 12)


@pytest.mark.parametrize("row_count", [7_000_000, 26_000_000, 100_000_000])
def test_shard_count_is_multiple_of_core_count_for_large_inputs(row_count):
    assert shards.plan_tasks(row_count, 1, 12, shards.MIN_SHARD_ROWS)[0] % 12 == 0


def test_small_model_leaves_cores_free_for_concurrent_training():
    assert shards.plan_tasks(1_500_000, 1, 12, shards.MIN_SHARD_ROWS) == (3, 1)
