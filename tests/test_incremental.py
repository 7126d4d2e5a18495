"""Tests that incremental tables converge regardless of feed batching, order, replays or crashes."""

import pytest
from pyspark.sql.types import StructType

from claimcast.incremental.claims import ClaimTable
from claimcast.incremental.labels import LabelTable
from claimcast.incremental.panel import PanelTable
from claimcast.sources import keyed_table
from claimcast.sources.keyed_table import KeyedTable
from claimcast.sources.tables import create_local_dataframe, read_masters, read_table
from tests.support import assert_same_rows, settings, list_staged_tables

SCHEMA = "key int, value string"


class Stopped(Exception):
    pass


def stop(*_):
    raise Stopped


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), ["key"], StructType.fromDDL(SCHEMA))


def test_read_returns_latest_upsert_per_key_across_snapshots(spark, table, monkeypatch):
    monkeypatch.setattr(keyed_table, "UPSERTS_PER_SNAPSHOT", 2)
    expected = {}
    for batch_id in range(5):
        updates = {0: str(batch_id), batch_id % 3 + 1: None if batch_id % 2 else "x"}
        table.upsert(create_local_dataframe(spark, updates.items(), SCHEMA))
        expected.update(updates)
        assert sorted(table.read().collect()) == sorted(expected.items())


def test_uncommitted_version_is_ignored_and_committed_version_is_not_rewritten(
    spark, table, tmp_path
):
    table.upsert(create_local_dataframe(spark, [(1, "first")], SCHEMA), version=0)
    table.upsert(
        create_local_dataframe(spark, [(1, "half"), (2, "half")], SCHEMA), version=1
    )
    (tmp_path / "upserts" / "version=1" / "_SUCCESS").unlink()
    assert table.read().collect() == [(1, "first")]
    table.upsert(create_local_dataframe(spark, [(1, "second")], SCHEMA), version=1)
    table.upsert(create_local_dataframe(spark, [(1, "replayed")], SCHEMA), version=1)
    assert table.read().collect() == [(1, "second")]


def test_small_upsert_reads_and_rewrites_only_affected_files(
    spark, table, monkeypatch, capsys
):
    large_table_settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    updates_df = create_local_dataframe(
        spark, [(5, "new"), (7999, "new"), (9000, "new")], SCHEMA
    )
    with settings(spark, large_table_settings):
        table.replace(
            spark.range(8000).selectExpr("int(id * 7 % 8000) AS key", "'old' AS value")
        )
        initial_files = set(table.read().inputFiles())
        assert (len(initial_files), len(table.read(among=updates_df).inputFiles())) == (
            8,
            2,
        )
        table.upsert(updates_df)
        assert sorted(table.read(among=updates_df).collect()) == updates_df.collect()
        table.read().explain()
        assert "Exchange hashpartitioning" not in capsys.readouterr().out
        monkeypatch.setattr(keyed_table, "UPSERTED_ROWS_PER_SNAPSHOT", 3)
        table.upsert(create_local_dataframe(spark, [(6, "new")], SCHEMA))
    assert len(initial_files & set(table.read().inputFiles())) == 6
    assert not any("/upserts/" in path for path in table.live_paths())
    assert dict(table.read().groupBy("value").count().collect()) == {
        "old": 7997,
        "new": 4,
    }


@pytest.mark.parametrize(
    "kind", [ClaimTable, LabelTable, PanelTable], ids=lambda cls: cls.__name__
)
def test_out_of_order_batches_with_crash_match_single_merge(
    spark, awkward_dir, tmp_path, monkeypatch, kind
):
    claims, feed = (
        read_table(spark, awkward_dir, name) for name in ("claims", "claim_feed")
    )
    masters = read_masters(spark, awkward_dir)
    lookups = {
        ClaimTable: [masters],
        LabelTable: [],
        PanelTable: [masters["vehicles"]],
    }[kind]

    def merge(table_dir, changes):
        table = kind(spark, str(tmp_path / table_dir))
        table.start(claims)
        staged_before = list_staged_tables(spark)
        table.apply(changes, *lookups)
        assert list_staged_tables(spark) == staged_before
        return table.read().collect()

    expected = merge("at_once", feed)
    merge("in_parts", feed.filter("change_id >= 70"))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(KeyedTable, "upsert", stop)
        merge("in_parts", feed.filter("change_id < 90"))
    assert_same_rows(merge("in_parts", feed.filter("change_id < 90")), expected)
    assert_same_rows(merge("in_parts", feed), expected)
