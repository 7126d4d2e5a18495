"""Skew-resistant many-to-one joins.

The pool account, a fleet-wide run and the null key each cover a large share of their table, and a
shuffle join would send those rows to one task. Adaptive query execution (AQE) splits skewed
partitions only if it is enabled and the plan allows it, so these joins do not rely on it. Lookup
tables that are small on disk are broadcast. Otherwise, hot keys are detected by sampling and only
those keys are salted. Sampling affects partition balance only, never the result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr, lit, pmod, sequence

from claimcast.operators.ordering import SAMPLES_PER_BLOCK, compute_rows_per_block
from claimcast.sources import files
from claimcast.sources.tables import ROW_ID, with_row_ids

MAX_LOOKUP_BYTES_SETTING = "spark.claimcast.maxLookupBytes"
MAX_LOOKUP_BYTES = 10 * 2**20

JoinType = Literal["left", "inner", "left_semi"]

_SALT_COLUMN = "_lookup_salt"


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: JoinType = "left",
    row_id: str | None = None,
    same_keys: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a file-backed ``lookup_df`` with one row per key, by broadcast or salting.

    ``row_id`` names a column that identifies each row. Salts are derived from it, so partitioning
    is deterministic across task retries. If the lookup table is large and ``df`` has neither that
    column nor ``ROW_ID``, ``df`` is first materialized with row ids. For ``same_keys`` see
    :func:`salted_join`.
    """
    if _is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    if row_id or ROW_ID in df.columns:
        return salted_join(df, lookup_df, join_keys, how, row_id or ROW_ID, same_keys)
    return salted_join(with_row_ids(df), lookup_df, join_keys, how).drop(ROW_ID)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a file-backed table if small. For one-to-one joins, which need no salting."""
    return broadcast(df) if _is_broadcastable(df) else df


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: JoinType = "left",
    row_id: str = ROW_ID,
    same_keys: DataFrame | None = None,
) -> DataFrame:
    """Join by salting the hot keys in ``df`` and replicating their lookup rows for each salt.

    If ``df`` is expensive to compute twice, pass a scan of its join keys as ``same_keys``.
    """
    # Cast keys to their common type before hashing, so equal keys hash the same on both sides.
    key_types = df.select(*join_keys).union(lookup_df.select(*join_keys)).dtypes
    key_hash = f"xxhash64({', '.join(f'try_cast(`{key}` AS {dtype})' for key, dtype in key_types)})"
    salt_count = _compute_salt_count(df if same_keys is None else same_keys, key_hash)
    salted_df = df.withColumn(_SALT_COLUMN, pmod(F.hash(row_id), salt_count))
    replicated_df = lookup_df.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total input file size is within the broadcast limit.

    A DataFrame with no input files has an unknown size and is not broadcast.
    """
    spark, paths = df.sparkSession, df.inputFiles()
    max_bytes = int(spark.conf.get(MAX_LOOKUP_BYTES_SETTING, str(MAX_LOOKUP_BYTES)))
    cumulative_sizes = accumulate(files.size(spark, path) for path in paths)
    return bool(paths) and all(size <= max_bytes for size in cumulative_sizes)


def _compute_salt_count(df: DataFrame, key_hash: str) -> Column:
    """Return each key's salt count: its estimated block count, rounded up to a power of two.

    Only hashes of keys larger than one block are collected, so their number is bounded by the
    block count regardless of input size. They are embedded as literals, which keeps them identical
    on both sides of the join and across retries.
    """
    rows_per_block = compute_rows_per_block(df.sparkSession, df.count())
    samples_per_block = min(SAMPLES_PER_BLOCK, rows_per_block)
    sample_df = df.selectExpr(f"{key_hash} AS hash").sample(
        samples_per_block / rows_per_block, seed=0
    )
    hashes_by_salt_count = defaultdict(list)
    for hash_value, count in (
        sample_df.groupBy("hash")
        .count()
        .filter(f"count > {samples_per_block}")
        .collect()
    ):
        hashes_by_salt_count[
            1 << ((count - 1) // samples_per_block).bit_length()
        ].append(f"{hash_value}L")
    cases = [
        f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {n}"
        for n, hashes in hashes_by_salt_count.items()
    ]
    return expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else lit(1)
