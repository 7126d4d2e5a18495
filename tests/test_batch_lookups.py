"""Tests for encoding categorical levels with batched lookups instead of joins, on synthetic data."""

from claimcast.risk.levels import DROPPED_LEVEL, UNKNOWN_LEVEL, LevelEncoder, fit_levels
from claimcast.sources.workspace import materialize


def test_batch_encoding_matches_join_encoding_without_a_join(spark, capsys):
    exprs = ["IF(id = 2, NULL, repeat('é', int(id))) AS kind", "string(NULL) AS blank"]
    df = spark.range(5).selectExpr("id", *exprs)
    columns = ["kind", "blank", "id"]
    encoder = LevelEncoder(
        columns, materialize(fit_levels(df.filter("id < 4"), columns, 0))
    )
    encoded_df = encoder.with_slots_in_batches(df)
    encoded_df.explain()
    assert "Join" not in capsys.readouterr().out
    actual = sorted(encoded_df.collect())
    assert actual == sorted(encoder.with_slots(df).collect())
    expected = [DROPPED_LEVEL, 0, DROPPED_LEVEL, 1, UNKNOWN_LEVEL]
    assert [row.level_slots[0] for row in actual] == expected
