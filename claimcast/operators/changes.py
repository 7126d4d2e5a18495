"""Change feed operators: select the latest change per claim and join master data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, max_by, struct

from claimcast.operators.lookups import join_lookup
from claimcast.sources.errors import DuplicateKeyError
from claimcast.sources.schemas import MASTER_KEYS, CLAIM_FACT_COLUMNS


def is_withdrawal() -> Column:
    """Return whether a change deletes its claim. All other changes contain the full record."""
    return col("change_kind") == "withdraw"


def get_latest_changes(
    feed: DataFrame, columns: Sequence[str] = CLAIM_FACT_COLUMNS, *extra_aggs: Column
) -> DataFrame:
    """Return the change with the highest ``change_id`` per claim, with a ``withdrawn`` flag.

    Only ``columns`` are included in the shuffle. ``extra_aggs`` are computed per claim.
    """
    value_columns = [name for name in columns if name != "claim_id"]
    change = struct("change_id", is_withdrawal().alias("withdrawn"), *value_columns)
    claims = feed.groupBy("claim_id").agg(
        max_by(change, "change_id").alias("latest"), *extra_aggs
    )
    return claims.select("claim_id", "latest.*", *claims.columns[2:])


def join_master_tables(
    claims: DataFrame, masters: Mapping[str, DataFrame]
) -> DataFrame:
    """Left join each master table on its exact key; null or unmatched keys yield null columns.

    The vehicle master grows with the fleet. Once it is too large to broadcast, the skewed keys
    (the pool account and null vehicle ids) are salted across tasks.
    """
    for name, master in masters.items():
        claims = join_lookup(claims, master, [MASTER_KEYS[name]])
    return claims


def check_unique_keys(masters: Mapping[str, DataFrame]) -> None:
    """Raise ``DuplicateKeyError`` if any master table has a duplicate non-null key."""
    duplicate_dfs = [
        master.groupBy(MASTER_KEYS[name])
        .count()
        .filter(f"count > 1 AND {MASTER_KEYS[name]} IS NOT NULL")
        .selectExpr(f"'{name}' AS master", f"string({MASTER_KEYS[name]}) AS key")
        for name, master in masters.items()
    ]
    duplicate = (
        reduce(DataFrame.union, duplicate_dfs)
        .agg(F.min(struct("master", "key")))
        .first()[0]
    )
    if duplicate is not None:
        raise DuplicateKeyError(
            f"{duplicate.master} lists the key {duplicate.key!r} more than once"
        )


def find_unmatched_keys(feed: DataFrame, masters: Mapping[str, DataFrame]) -> DataFrame:
    """Return feed keys missing from their master table, aggregating before the anti join."""
    unmatched_dfs = []
    for name, master in masters.items():
        key = MASTER_KEYS[name]
        unmatched_dfs.append(
            feed.filter(f"{key} IS NOT NULL")
            .groupBy(key)
            .agg(
                count_distinct("claim_id").alias("claim_count"),
                F.min("received_at").alias("first_received"),
            )
            .join(master, key, "left_anti")
            .selectExpr(
                f"'{name}' AS master",
                f"string({key}) AS key_value",
                "claim_count",
                "first_received",
            )
        )
    return reduce(DataFrame.union, unmatched_dfs)
