"""Combine claims from both sales channels: the claim table and the manually maintained sheet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, when

from claimcast.functions.numbers import finite_or_null
from claimcast.operators.lookups import join_lookup
from claimcast.operators.sheet import type_sheet
from claimcast.sources.schemas import CLAIMS, COST, ID_COLUMNS, MEASURE_COLUMNS
from claimcast.sources.tables import ROW_ID, with_row_ids
from claimcast.sources.workspace import materialize

KEPT = "kept"


def union_channels(
    claims: DataFrame, sheet: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union both channels and add an ``in_sheet`` flag.

    Dates are parsed, non-finite measures become null, and ids are cast to strings.
    """
    cleaned_columns = {
        name: finite_or_null(name) for name in MEASURE_COLUMNS if name in columns
    }
    cleaned_columns |= {
        name: col(name).cast("string") for name in ID_COLUMNS if name in columns
    }
    claims_df, sheet_df = (
        type_sheet(df.select(*columns)).withColumns(
            {**cleaned_columns, "in_sheet": lit(df is sheet)}
        )
        for df in (claims, sheet)
    )
    return claims_df.union(sheet_df)


def get_fleet_claims(claims: DataFrame, sheet: DataFrame) -> DataFrame:
    """Return rows from both channels with a date and an integer vehicle id, as in the master."""
    combined_df = union_channels(claims, sheet, [*ID_COLUMNS, "claim_date", COST]).drop(
        "in_sheet"
    )
    typed_df = combined_df.withColumn(
        "vehicle_id", col("vehicle_id").try_cast("bigint")
    )
    return typed_df.dropna(subset=["vehicle_id", "claim_date"])


def reconcile_channels(claims: DataFrame, sheet: DataFrame) -> DataFrame:
    """Return distinct records with ``claims_rows`` and ``sheet_rows`` counts and a ``status``.

    The status is 'no_id' if the claim id is null, 'conflict' if a different record has the same
    id, and 'kept' otherwise.
    """
    records = with_row_ids(
        union_channels(claims, sheet, CLAIMS.names)
        .groupBy(*CLAIMS.names)
        .agg(
            expr("count_if(NOT in_sheet) AS claims_rows"),
            expr("count_if(in_sheet) AS sheet_rows"),
        )
    )
    version_counts = records.dropna(subset=["claim_id"]).groupBy("claim_id").count()
    conflicting_ids = materialize(version_counts.filter("count > 1"))
    status = when(isnull("claim_id"), "no_id").when(isnotnull("count"), "conflict")
    reconciled_df = join_lookup(records, conflicting_ids, ["claim_id"]).withColumn(
        "status", status.otherwise(KEPT)
    )
    return reconciled_df.drop("count", ROW_ID)
