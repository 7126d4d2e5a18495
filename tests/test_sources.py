"""Tests for readers, writers and the shared workspace directory."""

import datetime
from types import SimpleNamespace

import pytest

from claimcast.plans import features, features_sql, ingest, ingest_sql, quality
from claimcast.sources import workspace
from claimcast.sources.errors import (
    DuplicateKeyError,
    MissingColumnsError,
    MissingTableError,
)
from claimcast.sources.sinks import write_csv
from claimcast.sources.tables import read_sheet, read_table
from tests.support import assert_matches_sql, settings, list_staged_tables, write_tables


def test_claim_sheet_round_trips_through_csv(spark, awkward_dir, tmp_path):
    write_csv(read_sheet(spark, awkward_dir), f"{tmp_path}/claim_sheet.csv")
    typed_df = ingest.claim_sheet_ingest(spark, str(tmp_path))
    assert_matches_sql(typed_df, ingest_sql.TYPED_CLAIM_SHEET, awkward_dir)
    labelled_df = features.training_dataset_job(spark, str(tmp_path))
    assert_matches_sql(labelled_df, features_sql.TRAINING_ROWS, awkward_dir)


def test_ingest_casts_only_columns_present_in_input(spark, tmp_path):
    # The sheet and its malformed values are synthetic test data.
    lines = [
        "avg_daily_km,note,claim_id,sale_date",
        " 12 ,7,1,2021-03-04",
        "12 km,,#REF!,soon",
    ]
    (tmp_path / "claim_sheet.csv").write_text("\n".join(lines))
    for _ in range(2):
        typed_rows = ingest.claim_sheet_ingest(
            spark, str(tmp_path), f"{tmp_path}/out"
        ).collect()
        assert typed_rows == [
            (12.0, "7", "1", datetime.datetime(2021, 3, 4)),
            (None, None, "#REF!", None),
        ]
    with pytest.raises(MissingColumnsError, match="vehicle_id, claim_date, season"):
        features.training_dataset_job(spark, str(tmp_path))


def test_large_csv_file_is_split_into_multiple_partitions(spark, tmp_path):
    lines = ["claim_id,city,zone", *(f'{n},"a,""b""",5" wheel' for n in range(5_000))]
    (tmp_path / "claim_sheet.csv").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16384"}):
        sheet_df = read_sheet(spark, str(tmp_path))
        assert sheet_df.selectExpr("spark_partition_id()").distinct().count() > 4
        assert sorted(sheet_df.collect()) == [
            (n, 'a,"b"', '5" wheel') for n in range(5_000)
        ]


def test_only_staged_tables_are_released(spark, awkward_dir):
    staged_before = list_staged_tables(spark)
    claims_df = read_table(spark, awkward_dir, "claims")
    with workspace.scratch():
        staged_df = workspace.materialize(claims_df)
        workspace.release(claims_df, staged_df.select("*"))
        assert staged_df.count() == claims_df.count() > 0
    assert list_staged_tables(spark) == staged_before


def test_error_names_missing_table_or_column(spark, awkward_dir, tmp_path):
    with pytest.raises(MissingTableError, match="claims.parquet"):
        quality.data_quality_audit(spark, str(tmp_path))
    claims_df = read_table(spark, awkward_dir, "claims")
    claims_df.drop("zone").write.parquet(f"{tmp_path}/claims.parquet")
    with pytest.raises(MissingColumnsError, match="zone"):
        quality.data_quality_audit(spark, str(tmp_path))


def test_merge_raises_on_duplicate_key_in_master_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, dealers=[{"dealer_id": key} for key in ("a", "b", "b")]
    )
    with pytest.raises(DuplicateKeyError, match="dealers lists the key 'b'"):
        ingest.merged_table_build(spark, data_dir)


def make_fake_cluster_session(conf):
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=lambda path: checkpoint_dirs.append(
            f"{path}/{len(checkpoint_dirs)}"
        ),
    )
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert workspace.make_unique_path(session, "stage").startswith(
        "hdfs:///shared/1/stage-"
    )
    assert workspace.get_shared_folder(session) == "hdfs:///shared/1"
    session.conf["spark.checkpoint.dir"] = "hdfs:///moved"
    assert workspace.get_shared_folder(session).startswith("hdfs:///moved/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_fake_cluster_session({}))
