"""Tests that lookup joins match a plain join while avoiding partition skew."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from claimcast.operators.lookups import MAX_LOOKUP_BYTES_SETTING, join_lookup
from claimcast.sources.sinks import write_table
from tests.support import LARGE_INPUT_SETTINGS, settings

ROW_COUNT = 9_000
AQE_DISABLED_SETTINGS = {**LARGE_INPUT_SETTINGS, "spark.sql.adaptive.enabled": "false"}


@pytest.fixture(scope="module")
def rows(spark):
    """Build a skewed DataFrame split evenly between one hot key, null keys and distinct keys."""
    return spark.range(ROW_COUNT, numPartitions=3).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 8 WHEN 1 THEN NULL ELSE id END AS key",
        "IF(id % 3 = 2 AND id % 5 = 0, '', 'a') AS kind",
    )


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    even_keys = spark.range(0, ROW_COUNT, 2, numPartitions=2).selectExpr(
        "nullif(id, 0) AS key", "'a' AS kind", "string(id) AS name"
    )
    return write_table(even_keys, f"{tmp_path_factory.mktemp('lookups')}/50% of + keys")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
@pytest.mark.parametrize(
    "chosen", [{}, LARGE_INPUT_SETTINGS], ids=["broadcast", "salted"]
)
def test_join_lookup_matches_plain_join(spark, rows, table, how, chosen):
    left_df = rows.drop("id")
    join_keys = ["key", "kind"]
    expected_df = left_df.join(table, join_keys, how)
    with settings(spark, chosen):
        actual_df = join_lookup(left_df, table, join_keys, how)
        assert actual_df.columns == expected_df.columns
        assert Counter(actual_df.collect()) == Counter(expected_df.collect())


@pytest.mark.parametrize("row_id", ["id", None])
def test_hot_key_is_spread_across_partitions(spark, rows, table, row_id):
    def max_partition_rows(joined_df):
        return max(Counter(joined_df.select(spark_partition_id()).collect()).values())

    with settings(spark, AQE_DISABLED_SETTINGS):
        assert max_partition_rows(rows.join(table, "key", "left")) >= ROW_COUNT / 3
        assert (
            max_partition_rows(join_lookup(rows, table, ["key"], row_id=row_id))
            < ROW_COUNT / 4
        )


def test_broadcasts_only_tables_with_known_size_below_limit(spark, rows, table, capsys):
    def uses_sort_merge_join(lookup_df, max_bytes):
        with settings(
            spark, {**AQE_DISABLED_SETTINGS, MAX_LOOKUP_BYTES_SETTING: str(max_bytes)}
        ):
            join_lookup(rows, lookup_df, ["key"], row_id="id").explain()
        return "SortMergeJoin" in capsys.readouterr().out

    assert not uses_sort_merge_join(table, 1_000_000)
    assert uses_sort_merge_join(table, 1_000)
    assert uses_sort_merge_join(spark.range(3).toDF("key"), 1_000_000)


def test_hot_key_matches_when_join_key_types_differ(spark, rows, table):
    int_key_df = rows.withColumn("key", col("key").cast("int"))
    with settings(spark, LARGE_INPUT_SETTINGS):
        actual_df = join_lookup(int_key_df, table, ["key"], "inner", row_id="id")
        assert actual_df.count() == rows.join(table, "key").count()


def test_handles_empty_input_on_either_side(spark, rows, table):
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert join_lookup(rows.limit(0), table, ["key"]).isEmpty()
        assert (
            join_lookup(rows, table.limit(0), ["key"]).filter("name IS NULL").count()
            == ROW_COUNT
        )
