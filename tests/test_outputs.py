"""Tests for the files that jobs write to their output directory."""

import datetime

import pytest
from claimcast.plans import features, quality, reports
from claimcast.reporting.documents import extract_variant_metrics
from claimcast.sources.schemas import CLAIMS
from claimcast.sources.tables import read_table
from tests.support import assert_same_rows, read_csv_rows


def test_audit_output_preserves_all_input_rows(spark, awkward_dir, tmp_path):
    quality.data_quality_audit(spark, awkward_dir, str(tmp_path))
    audit_df = spark.read.parquet(f"{tmp_path}/audit")
    assert audit_df.filter("(outcome = 'passed') != (size(reasons) = 0)").isEmpty()
    claims_df = read_table(spark, awkward_dir, "claims")
    assert_same_rows(audit_df.select(*CLAIMS.names).collect(), claims_df.collect())


def test_predictions_csv_is_sorted_by_rank(spark, awkward_dir, tmp_path):
    for _ in range(2):
        ranks_df = reports.vehicle_risk_ranks(spark, awkward_dir, str(tmp_path))
    column_types = {
        "run_id": int,
        "risk_rank": int,
        "vehicle_id": int,
        "risk_score": float,
    }
    written_rows = [
        tuple(convert(row[name]) for name, convert in column_types.items())
        for row in read_csv_rows(tmp_path / "claim_predictions.csv")
    ]
    assert written_rows == sorted(ranks_df.select(*column_types).collect())


def test_triage_queues_are_partitioned_by_dealer(spark, awkward_dir, tmp_path):
    queues = reports.high_risk_triage_queue(spark, awkward_dir, str(tmp_path)).collect()
    partition_dirs = list((tmp_path / "triage_queues").glob("dealer=*"))
    assert len(partition_dirs) == len({row.dealer_id for row in queues})
    for partition_dir in partition_dirs:
        actual = spark.read.parquet(str(partition_dir)).collect()
        assert_same_rows(
            actual, [row for row in queues if row.dealer_id == actual[0].dealer_id]
        )
