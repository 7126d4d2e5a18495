"""Tests that streaming jobs match batch results across micro-batches, a restart and a replay."""

import pytest
from claimcast.plans import streams, streams_sql
from claimcast.sources.schemas import CLAIM_SHEET, CLAIMS
from claimcast.sources.tables import read_table
from claimcast.streaming.io import BATCH_BYTES_SETTING
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    TINY_BLOCK_SETTINGS,
    add_file,
    assert_matches_sql,
    settings,
    write_tables,
)

ONE_FILE_PER_BATCH = {
    **TINY_BLOCK_SETTINGS,
    BATCH_BYTES_SETTING: "1",
    "spark.sql.shuffle.partitions": "3",
}

STREAMS = {
    streams.stream_sheet_ingest: ("claim_sheet", streams_sql.CLASSIFIED_SHEET_ROWS),
    streams.stream_claim_upsert: ("claim_feed", streams_sql.CURRENT_CLAIMS),
    streams.stream_monthly_cost: ("claims", streams_sql.MONTHLY_TOTALS),
    streams.stream_latest_claim: ("claims", streams_sql.LATEST_CLAIMS),
    streams.stream_next_claim_labels: ("claims", streams_sql.CURRENT_LABELS),
    streams.stream_cost_outlier_alerts: ("claim_feed", streams_sql.COST_ALERTS),
}


def run_with_crash_recovery(spark, job, source, base_dir, **options):
    """Process two files, simulate a crash before the second commit, and restart with a third."""
    tables = generate_edge_case_tables()
    data_dir = str(base_dir / "in")
    output_dir = base_dir / "out"
    rows = tables[source]
    write_tables(data_dir, **{**tables, source: rows[0::3]})
    add_file(data_dir, source, rows[1::3])
    with settings(spark, ONE_FILE_PER_BATCH):
        job(spark, data_dir, str(output_dir), **options)
        commits = [
            *output_dir.glob("**/commits/1"),
            *output_dir.glob("**/commits/.1.crc"),
        ]
        assert commits
        for commit in commits:
            commit.unlink()
        add_file(data_dir, source, rows[2::3])
        return job(spark, data_dir, str(output_dir), **options)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_crash_recovery_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, job
):
    source, sql = STREAMS[job]
    assert_matches_sql(
        run_with_crash_recovery(spark, job, source, tmp_path), sql, awkward_dir
    )


def test_accepted_rows_are_typed_and_rejected_rows_stay_raw(
    spark, awkward_dir, tmp_path
):
    streams.stream_sheet_ingest(spark, awkward_dir, str(tmp_path))
    accepted_df = spark.read.parquet(f"{tmp_path}/sheet_rows/accepted/rows")
    rejected_df = spark.read.parquet(f"{tmp_path}/sheet_rows/rejected/rows")
    assert accepted_df.schema == CLAIMS
    assert rejected_df.drop("reason").schema == CLAIM_SHEET
    assert not rejected_df.filter(
        "claim_date = '2023-02-30' AND reason = 'no_date'"
    ).isEmpty()
