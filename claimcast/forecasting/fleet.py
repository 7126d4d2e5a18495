"""Cost forecasts based on the number of vehicles under warranty."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    month,
    try_divide,
    when,
)

from claimcast.forecasting.intervals import FORECAST_MONTHS
from claimcast.forecasting.panel import PANEL_KEYS
from claimcast.functions.dates import month_start
from claimcast.functions.numbers import ratio_or_zero

HALF_LIFE_MONTHS = 12

# Prior weight, in months of average cost, that shrinks each seasonal factor towards 1.
SEASON_PRIOR_MONTHS = 1


def coverage_changes(vehicles: DataFrame) -> DataFrame:
    """Compute the month-over-month change in vehicles covered on the first day of the month.

    Each warranty emits +1 when coverage starts and -1 after it ends, so a vehicle produces two
    rows regardless of warranty length.
    """
    just_before_start = expr("warranty_start_date - INTERVAL 1 MICROSECOND")
    coverage_periods = vehicles.select(
        "model_variant",
        add_months(month_start(just_before_start), 1).alias("begins"),
        add_months(month_start("warranty_end_date"), 1).alias("lapses"),
    )
    return (
        coverage_periods.filter("model_variant IS NOT NULL AND begins < lapses")
        .selectExpr(
            "model_variant", "stack(2, begins, 1, lapses, -1) AS (month, change)"
        )
        .groupBy(*PANEL_KEYS)
        .agg(F.sum("change").alias("change"))
    )


def forecast_from_fleet(
    series: DataFrame, vehicles: DataFrame, steps: int = FORECAST_MONTHS
) -> DataFrame:
    """Forecast each variant as (cost per covered vehicle x vehicles + baseline) x seasonal factor.

    The baseline is the variant's mean cost in months with no covered vehicles. The rate and
    baseline are weighted by recency; the seasonal factors use the whole series.
    """
    # The seasonal factor is the smoothed ratio of actual cost to the cost expected from fleet size.
    prior = (
        SEASON_PRIOR_MONTHS * _historical_sum(col("usual")) / _historical_sum(lit(1))
    )
    actual, expected = (
        _historical_sum(col(name), month("month")) + prior for name in ("cost", "usual")
    )
    seasonal_factor = greatest(
        coalesce(try_divide(actual, expected), lit(1.0)), lit(0.0)
    )
    recency_weight = 2.0 ** (col("step") / HALF_LIFE_MONTHS)
    return (
        _with_covered_vehicles(series, vehicles, steps)
        .withColumns(
            {
                "usual": _estimate_fleet_cost(lit(1.0)),
                "recent": _estimate_fleet_cost(recency_weight),
            }
        )
        .withColumn("forecasted_cost", col("recent") * seasonal_factor)
        .filter("step > 0")
        .select("model_variant", "step", "month", "covered_vehicles", "forecasted_cost")
    )


def _historical_sum(value: Column, *partition_cols: Column) -> Column:
    """Sum ``value`` over historical months, partitioned by variant and ``partition_cols``."""
    window = Window.partitionBy("model_variant", *partition_cols)
    return F.sum(when(col("step") <= 0, value).otherwise(0.0)).over(window)


def _estimate_fleet_cost(weight: Column) -> Column:
    """Estimate monthly cost from the covered vehicle count, weighting history by ``weight``."""
    cost = col("cost")
    covered = col("covered_vehicles")
    baseline_weight = when(covered == 0, weight).otherwise(0.0)
    baseline = ratio_or_zero(
        _historical_sum(baseline_weight * cost), _historical_sum(baseline_weight)
    )
    above_baseline = _historical_sum(weight * cost) - baseline * _historical_sum(weight)
    rate = ratio_or_zero(above_baseline, _historical_sum(weight * covered))
    return greatest(baseline + rate * covered, lit(0.0))


def _with_covered_vehicles(
    series: DataFrame, vehicles: DataFrame, steps: int
) -> DataFrame:
    """Explode each series into past (``step <= 0``) and future months with ``covered_vehicles``."""
    months = series.selectExpr(
        "*", f"explode(sequence(1 - size(costs), {steps})) AS step"
    ).selectExpr(
        "model_variant",
        "step",
        "add_months(last_month, step) AS month",
        "get(costs, size(costs) - 1 + step) AS cost",
    )
    by_month = Window.partitionBy("model_variant").orderBy("month")
    return (
        months.unionByName(coverage_changes(vehicles), allowMissingColumns=True)
        .withColumn(
            "covered_vehicles", coalesce(F.sum("change").over(by_month), lit(0))
        )
        .filter("step IS NOT NULL")
    )
