"""Jobs that build the merged claim table and incrementally update it and its downstream tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimcast.forecasting.panel import PANEL_KEYS
from claimcast.functions.numbers import finite_or_null, round_currency
from claimcast.incremental.claims import ClaimTable
from claimcast.incremental.labels import LabelTable
from claimcast.incremental.panel import PanelTable
from claimcast.operators.changes import (
    join_master_tables,
    check_unique_keys,
    get_latest_changes,
)
from claimcast.operators.channels import KEPT, reconcile_channels
from claimcast.operators.sheet import type_sheet
from claimcast.sources.schemas import CLAIMS, COST
from claimcast.sources.sinks import write_table
from claimcast.sources.tables import (
    read_claim_sources,
    read_masters,
    read_sheet,
    read_table,
    get_table_path,
)
from claimcast.sources.workspace import resolve_output_folder


def claim_sheet_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the exported sheet into a typed claim table; unparseable values become null."""
    typed_claims = type_sheet(read_sheet(spark, data_dir))
    return write_table(
        typed_claims, get_table_path(resolve_output_folder(spark, output_dir), "claims")
    )


def channel_consolidation_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge both sales channels, quarantining records that conflict or have no claim ID."""
    folder = resolve_output_folder(spark, output_dir)
    records = reconcile_channels(*read_claim_sources(spark, data_dir, CLAIMS.names))
    write_table(
        records.filter(records.status != KEPT),
        get_table_path(folder, "set_aside_claims"),
    )
    write_table(
        records.filter(records.status == KEPT).select(*CLAIMS.names),
        get_table_path(folder, "claims"),
    )
    output_cols = ["claim_id", "vehicle_id", "model_variant", "claim_date", COST]
    return records.select(*output_cols, "claims_rows", "sheet_rows", "status")


def merged_table_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the merged claim table from the feed's current claims and the three master tables."""
    masters = read_masters(spark, data_dir)
    check_unique_keys(masters)
    active_claims = get_latest_changes(
        read_table(spark, data_dir, "claim_feed")
    ).filter("NOT withdrawn")
    merged = join_master_tables(active_claims, masters).select(*CLAIMS.names)
    return write_table(
        merged, get_table_path(resolve_output_folder(spark, output_dir), "claims")
    )


def claims_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new, corrected and withdrawn claims into the stored claim table."""
    table = ClaimTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/current_claims"
    )
    table.start(read_table(spark, data_dir, "claims"))
    table.apply(
        read_table(spark, data_dir, "claim_feed"), read_masters(spark, data_dir)
    )
    output_cols = [
        "claim_id",
        "vehicle_id",
        "claim_date",
        "model_variant",
        "subsystem",
        "dealer_name",
    ]
    return table.read().select(*output_cols, finite_or_null(COST).alias(COST), "origin")


def monthly_panel_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change feed to the stored monthly cost panel and return costs before and after."""
    table = PanelTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/current_panel"
    )
    table.start(read_table(spark, data_dir, "claims"))
    before = table.read().select(
        *PANEL_KEYS, round_currency("cost").alias("cost_before")
    )
    table.apply(
        read_table(spark, data_dir, "claim_feed"),
        read_table(spark, data_dir, "vehicles"),
    )
    after = table.read().select(*PANEL_KEYS, round_currency("cost").alias("cost_after"))
    return before.join(after, list(PANEL_KEYS), "full")


def label_refresh_after_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change feed to the stored labels and return the claims whose label changed."""
    table = LabelTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/current_labels"
    )
    table.start(read_table(spark, data_dir, "claims", row_ids=True))
    before = table.read().selectExpr("claim_id", "label AS label_before")
    table.apply(read_table(spark, data_dir, "claim_feed"))
    return (
        table.read()
        .join(before, "claim_id")
        .filter("label != label_before")
        .selectExpr(
            "claim_id",
            "vehicle_id",
            "label_before",
            "label AS label_after",
            "change_id IS NOT NULL AS in_feed",
        )
    )
