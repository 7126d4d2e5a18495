"""Monthly cost series per variant.

Claims are first aggregated to one row per variant and month. Series length is then bounded by the
number of months regardless of claim volume, so a series is safe to sort or hold in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    sequence,
    size,
)

from claimcast.functions.columns import as_column
from claimcast.functions.dates import month_start, calendar_months_between
from claimcast.functions.numbers import finite_or_null
from claimcast.sources.schemas import COST

PANEL_INPUTS = ("model_variant", "claim_date", COST)
PANEL_KEYS = ("model_variant", "month")


def panel_columns() -> list[Column]:
    """Return ``model_variant``, ``month`` and finite ``cost``; the panel requires all three."""
    month = month_start("claim_date")
    cost = finite_or_null(COST)
    return [col("model_variant"), month.alias("month"), cost.alias("cost")]


def aggregate_monthly_costs(costs: DataFrame) -> DataFrame:
    """Aggregate ``claim_rows`` and ``cost`` by variant and month, skipping null keys and costs."""
    return (
        costs.dropna(subset=[*PANEL_KEYS, "cost"])
        .groupBy(*PANEL_KEYS)
        .agg(count("*").alias("claim_rows"), F.sum("cost").alias("cost"))
    )


def fill_missing_months(monthly_costs: DataFrame) -> DataFrame:
    """Zero-fill gaps in each series by exploding every row over the missing months after it."""
    by_month = Window.partitionBy("model_variant").orderBy("month")
    gap = coalesce(calendar_months_between("month", "next_month") - 1, lit(0))
    return (
        monthly_costs.withColumn("next_month", lead("month").over(by_month))
        .withColumn("later", explode(sequence(lit(0), gap)))
        .selectExpr(
            "model_variant",
            "add_months(month, later) AS month",
            "IF(later = 0, claim_rows, 0) AS claim_rows",
            "IF(later = 0, cost, 0) AS cost",
        )
    )


def build_monthly_panel(claims: DataFrame) -> DataFrame:
    """Build one row per variant and month from its first claim to its last, zero-filling gaps."""
    return fill_missing_months(aggregate_monthly_costs(claims.select(*panel_columns())))


def panel_to_series(panel: DataFrame) -> DataFrame:
    """Return one row per variant with its ``costs`` array in month order and its ``last_month``."""
    return panel.groupBy("model_variant").agg(
        F.max("month").alias("last_month"),
        expr("sort_array(collect_list(struct(month, cost))).cost AS costs"),
    )


def drop_last_months(series: DataFrame, months: Column | str) -> DataFrame:
    """Drop the last ``months`` values from each series and shift ``last_month`` to match."""
    months = as_column(months)
    return series.withColumns(
        {
            "costs": F.slice("costs", 1, size("costs") - months),
            "last_month": add_months("last_month", -months),
        }
    )
