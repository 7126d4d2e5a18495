"""Streaming jobs. Each ingests the files not yet processed for its ``output_dir``, then stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimcast.functions.numbers import finite_or_null
from claimcast.operators.quality import CostFences
from claimcast.operators.sheet import type_sheet
from claimcast.risk.boosting import Settings
from claimcast.risk.model import RiskModel
from claimcast.risk.training import fit_on_all_claims
from claimcast.sources import run_outputs
from claimcast.sources.schemas import COST
from claimcast.sources.tables import read_masters, read_table
from claimcast.sources.workspace import resolve_output_folder
from claimcast.streaming import claims, feed
from claimcast.streaming.io import stream_table


def stream_sheet_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest and cast new sheet rows, quarantining those missing a vehicle ID or claim date."""
    path = f"{resolve_output_folder(spark, output_dir)}/sheet_rows"
    accepted, rejected = claims.validate_and_route_sheet_rows(
        stream_table(spark, data_dir, "claim_sheet"), path
    )
    output_columns = ["claim_id", "vehicle_id", "model_variant", "claim_date", COST]
    return accepted.selectExpr(*output_columns, "'accepted' AS status").union(
        type_sheet(rejected.select(*output_columns, "reason"))
    )


def stream_claim_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the current state of each claim from the change feed."""
    path = f"{resolve_output_folder(spark, output_dir)}/claim_states"
    current_claims = feed.upsert_current_claims(
        stream_table(spark, data_dir, "claim_feed"), path
    )
    return current_claims.withColumn(COST, finite_or_null(COST)).select(
        "claim_id",
        "change_id",
        "vehicle_id",
        "claim_date",
        COST,
        "remarks",
        "changes_seen",
    )


def stream_monthly_cost(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert monthly costs per variant, including late claims and deduplicating redeliveries."""
    path = f"{resolve_output_folder(spark, output_dir)}/monthly_totals"
    return claims.upsert_monthly_costs(stream_table(spark, data_dir, "claims"), path)


def stream_latest_claim(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest claim for each vehicle, which is the record used for scoring."""
    path = f"{resolve_output_folder(spark, output_dir)}/latest_claims"
    return claims.upsert_latest_claims(stream_table(spark, data_dir, "claims"), path)


def stream_next_claim_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert next-claim labels, updating existing labels when claims arrive out of order."""
    path = f"{resolve_output_folder(spark, output_dir)}/claim_labels"
    return claims.upsert_labels(stream_table(spark, data_dir, "claims"), path).drop(
        "claim_date"
    )


def stream_risk_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Score incoming claims with a saved model so triage does not have to wait for a batch run.

    If ``model_dir`` is not set, use the model in the output folder, training it on the claim
    history if it does not exist yet.
    """
    output_root = resolve_output_folder(spark, output_dir)
    if model_dir is None:
        model_dir = f"{output_root}/{run_outputs.MODEL}"
        if not RiskModel.is_saved(spark, model_dir):
            claim_history = read_table(spark, data_dir, "claims", row_ids=True)
            fit_on_all_claims(claim_history, settings).save(spark, model_dir)
    return feed.write_risk_scores(
        stream_table(spark, data_dir, "claim_feed"),
        read_masters(spark, data_dir),
        RiskModel.load(spark, model_dir),
        f"{output_root}/change_scores",
    )


def stream_cost_outlier_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each change event whose cost is an outlier relative to past claims."""
    fences = CostFences.fit(read_table(spark, data_dir, "claims"))
    path = f"{resolve_output_folder(spark, output_dir)}/cost_alerts"
    return feed.append_cost_alerts(
        stream_table(spark, data_dir, "claim_feed"), fences, path
    )
