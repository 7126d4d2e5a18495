"""Streaming jobs that incrementally update tables from claims or claim sheet rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, struct, when
from pyspark.sql.types import StructType

from claimcast.forecasting.panel import PANEL_KEYS, panel_columns
from claimcast.functions.cells import parse_date
from claimcast.operators.history import HISTORY_COLUMNS, label_claims, get_latest_claims
from claimcast.operators.lookups import join_lookup
from claimcast.operators.sheet import type_sheet
from claimcast.sources.keyed_table import KeyedTable
from claimcast.sources.workspace import materialize
from claimcast.streaming.io import append_to_table, deduplicate_stream, merge_into_table

_LABELS_SCHEMA = (
    "claim_id bigint, vehicle_id bigint, claim_date timestamp_ntz,"
    " next_claim_id bigint, next_claim_date timestamp_ntz, label int"
)


def validate_and_route_sheet_rows(
    sheet_df: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    """Append typed valid rows and raw rejected rows (with a ``reason``), and return both tables."""
    rejection_reason = when(isnull("vehicle_id"), "no_vehicle").when(
        isnull(parse_date("claim_date")), "no_date"
    )
    validated_df = sheet_df.withColumn("reason", rejection_reason)
    accepted_df = type_sheet(validated_df.filter("reason IS NULL").drop("reason"))
    return (
        append_to_table(accepted_df, f"{path}/accepted"),
        append_to_table(validated_df.filter("reason IS NOT NULL"), f"{path}/rejected"),
    )


def upsert_monthly_costs(claims_df: DataFrame, path: str) -> DataFrame:
    """Upsert the count, total cost and max cost of deduplicated claims per variant and month."""
    costs_df = deduplicate_stream(
        claims_df.select("claim_id", *panel_columns()).dropna(), "claim_id"
    )
    totals_df = costs_df.groupBy(*PANEL_KEYS).agg(
        count("*").alias("claim_count"),
        F.sum("cost").alias("cost"),
        F.max("cost").alias("max_cost"),
    )
    return merge_into_table(
        totals_df,
        KeyedTable(claims_df.sparkSession, path, PANEL_KEYS, totals_df.schema),
    )


def upsert_latest_claims(claims_df: DataFrame, path: str) -> DataFrame:
    """Upsert each vehicle's latest claim and first claim date, using one state row per vehicle."""
    columns = ["claim_id", "claim_date", "model_variant", "dealer_id"]
    latest_df = get_latest_claims(
        claims_df, columns, F.min("claim_date").alias("first_claim_date")
    )
    table = KeyedTable(claims_df.sparkSession, path, ["vehicle_id"], latest_df.schema)
    return merge_into_table(latest_df, table)


def upsert_labels(claims_df: DataFrame, path: str) -> DataFrame:
    """Upsert each claim's next claim and label, recomputing those affected by late-arriving claims.

    A vehicle's history can be too large for one state row, so it is stored in the table. Each batch
    reads only the tail of each affected history, starting at the claim before its earliest incoming
    claim. This includes the stored row of any redelivered claim, so the stream can be stateless.
    """
    schema = StructType.fromDDL(_LABELS_SCHEMA)
    table = KeyedTable(claims_df.sparkSession, path, ["vehicle_id", "claim_id"], schema)

    def compute_label_updates(batch_df: DataFrame) -> DataFrame:
        if table.version < 0:
            return label_claims(batch_df)
        min_claim_date = F.min("claim_date").alias("since")
        vehicles_df = materialize(batch_df.groupBy("vehicle_id").agg(min_claim_date))
        affected_claims_df = (
            join_lookup(
                table.read(among=vehicles_df),
                vehicles_df,
                ["vehicle_id"],
                "inner",
                "claim_id",
            )
            .filter("next_claim_date IS NULL OR next_claim_date >= since")
            .select(*HISTORY_COLUMNS, struct("next_claim_id").alias("stored"))
        )
        history_df = affected_claims_df.unionByName(batch_df, allowMissingColumns=True)
        relabelled_df = label_claims(history_df, keep=["stored"])
        return relabelled_df.filter("stored IS DISTINCT FROM struct(next_claim_id)")

    return merge_into_table(
        claims_df.select(*HISTORY_COLUMNS).dropna(), table, compute_label_updates
    )
