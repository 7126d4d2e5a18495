"""Deterministic, size-limited sampling per group, for operators that fit a model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, isnull, lit, pmod, row_number

MAX_DOWNSAMPLED_GROUPS = 100_000
OVERSAMPLING = 8
_HASH_RANGE = 1 << 52


def sample_groups(
    df: DataFrame,
    key: str,
    sample_hash: Column,
    sample_size: int,
    distinct: bool = False,
) -> DataFrame:
    """Sample up to ``sample_size`` rows per ``key``, selected and ranked by ``sample_hash``.

    To limit skew, large groups are downsampled to a few times ``sample_size`` rows before the
    shuffle. Only groups with more than ``1 / MAX_DOWNSAMPLED_GROUPS`` of all rows qualify, which
    bounds the broadcast of group sizes. The 1-based rank is added as the ``pick`` column. With
    ``distinct``, rows are deduplicated before ranking.
    """
    target_size = OVERSAMPLING * sample_size
    is_large_group = col("count") > max(
        target_size, df.count() / MAX_DOWNSAMPLED_GROUPS
    )
    large_group_sizes = df.groupBy(key).count().filter(is_large_group)
    uniform_hash = pmod(sample_hash, lit(_HASH_RANGE)) / _HASH_RANGE
    with_sizes = df.join(broadcast(large_group_sizes), key, "left")
    downsampled = with_sizes.filter(
        isnull("count") | (uniform_hash * col("count") < target_size)
    ).drop("count")
    rank = row_number().over(Window.partitionBy(key).orderBy(uniform_hash))
    ranked = (downsampled.distinct() if distinct else downsampled).withColumn(
        "pick", rank
    )
    return ranked.filter(col("pick") <= sample_size)
