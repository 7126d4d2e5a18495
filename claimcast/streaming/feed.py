"""Streaming jobs that incrementally update tables from the claim change feed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from claimcast.functions.scores import risk_band
from claimcast.operators.changes import (
    join_master_tables,
    is_withdrawal,
    get_latest_changes,
)
from claimcast.operators.quality import CostFences
from claimcast.risk.model import RiskModel
from claimcast.sources.keyed_table import KeyedTable
from claimcast.sources.schemas import COST, CLAIM_FACT_COLUMNS
from claimcast.streaming.io import append_to_table, deduplicate_stream, merge_into_table

_SCORES_SCHEMA = (
    "change_id bigint, claim_id bigint, vehicle_id bigint, model_variant string,"
    " risk_score double, band string"
)


def upsert_current_claims(feed_df: DataFrame, path: str) -> DataFrame:
    """Upsert each claim's latest change and its ``changes_seen`` count.

    Withdrawn claims remain as tombstones in the table and state, so older changes cannot restore them.
    """
    changes_df = deduplicate_stream(feed_df.drop("received_at"), "change_id")
    latest_df = get_latest_changes(
        changes_df, [*CLAIM_FACT_COLUMNS, "remarks"], count("*").alias("changes_seen")
    )
    table = KeyedTable(feed_df.sparkSession, path, ["claim_id"], latest_df.schema)
    return merge_into_table(latest_df, table).filter("NOT withdrawn").drop("withdrawn")


def write_risk_scores(
    feed_df: DataFrame,
    master_tables: Mapping[str, DataFrame],
    model: RiskModel,
    path: str,
) -> DataFrame:
    """Score each claim filing or amendment once, using the same code as batch scoring."""

    def score_batch(batch_df: DataFrame) -> DataFrame:
        scored_df = model.score(join_master_tables(batch_df, master_tables))
        return scored_df.withColumn("band", risk_band("risk_score"))

    changes_df = feed_df.filter(~is_withdrawal()).select(
        "change_id", *CLAIM_FACT_COLUMNS
    )
    table = KeyedTable(
        feed_df.sparkSession, path, ["change_id"], StructType.fromDDL(_SCORES_SCHEMA)
    )
    return merge_into_table(
        deduplicate_stream(changes_df, "change_id"), table, score_batch
    )


def append_cost_alerts(feed_df: DataFrame, fences: CostFences, path: str) -> DataFrame:
    """Append one alert per change with an outlier cost. Only alerts enter the deduplication state."""
    alerts_df = feed_df.filter(~is_withdrawal() & fences.is_outlier()).select(
        "change_id",
        "claim_id",
        "received_at",
        COST,
        fences.side().alias("side"),
        fences.crossed().alias("fence"),
    )
    return append_to_table(deduplicate_stream(alerts_df, "change_id"), path)
