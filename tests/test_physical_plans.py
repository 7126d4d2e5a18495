"""Tests for physical plan properties that affect performance at scale but not query results."""

import re

import pytest

from claimcast.plans import (
    features,
    forecasts,
    insights,
    labelling,
    monitoring,
    quality,
    reports,
)
from claimcast.plans.features_sql import ONE_HOT_FEATURES
from claimcast.risk import levels
from tests.support import LARGE_INPUT_SETTINGS, assert_matches_sql, settings


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(job):
        with settings(
            spark, {**LARGE_INPUT_SETTINGS, "spark.sql.maxMetadataStringLength": "9999"}
        ):
            job(spark, awkward_dir).explain()
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan):
    schemas = ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    return set(re.findall(r"\b([a-z]\w*):", schemas))


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_derived_features_need_no_shuffle_or_python_udf(plan_of):
    plan = plan_of(features.derived_claim_features)
    assert count_shuffles(plan) == 0 and "Python" not in plan
    assert len(get_scanned_columns(plan)) == 9


def test_labels_prune_columns_and_shuffle_once_by_history_and_block(plan_of):
    plan = plan_of(labelling.next_claim_labels)
    assert get_scanned_columns(plan) == {"claim_id", "vehicle_id", "claim_date"}
    assert count_shuffles(plan) == 1
    assert re.search(r"hashpartitioning\(_history\S+ _block", plan)


def test_latest_claim_uses_partial_aggregation(plan_of):
    plan = plan_of(labelling.latest_claim_per_vehicle)
    assert "partial_min_by" in plan and "Window" not in plan


def test_cost_outlier_filter_is_pushed_down(plan_of):
    assert "Or(LessThan(total_claim_cost_inr" in plan_of(quality.cost_outlier_flags)


def test_top_risk_vehicles_apply_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", plan_of(reports.top_risk_vehicles)
    )


def test_classification_metrics_avoid_shuffle_joins_and_push_down_date_filters(plan_of):
    plan = plan_of(monitoring.classification_metrics)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert "GreaterThan(claim_date," in plan and "LessThan(claim_date," in plan


def test_levels_are_broadcast_only_below_size_limit(
    spark, awkward_dir, plan_of, monkeypatch
):
    assert count_shuffles(plan_of(features.one_hot_features)) == 0
    monkeypatch.setattr(levels, "MAX_BROADCAST_BYTES", 700)
    plan = plan_of(features.one_hot_features)
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (3, 13)
    with settings(spark, LARGE_INPUT_SETTINGS):
        encoded_df = features.one_hot_features(spark, awkward_dir)
        assert_matches_sql(encoded_df, ONE_HOT_FEATURES, awkward_dir)


@pytest.mark.parametrize(
    "job",
    [
        forecasts.first_claim_survival,
        forecasts.trend_seasonal_forecast,
        insights.zone_service_load,
        monitoring.budget_vs_actual,
        quality.unmatched_source_keys,
    ],
    ids=lambda job: job.__name__,
)
def test_large_tables_are_not_broadcast(plan_of, job):
    assert not re.search("Broadcast|Cartesian|Python", plan_of(job))
