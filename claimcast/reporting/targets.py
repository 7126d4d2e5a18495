"""Five quarterly business KPIs with year-over-year comparisons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    month,
    to_date,
    trunc,
    try_divide,
    year,
    zeroifnull,
)

from claimcast.forecasting.errors import percent_error
from claimcast.forecasting.fleet import coverage_changes
from claimcast.functions.cells import parse_date
from claimcast.functions.numbers import finite_sum
from claimcast.functions.scores import DECISION_THRESHOLD
from claimcast.reporting.forecasts import parse_forecast_points
from claimcast.risk.outreach import compute_prevention_rates
from claimcast.sources.schemas import COST
from claimcast.sources.workspace import materialize


def compute_quarterly_kpis(
    history: DataFrame,
    vehicles: DataFrame,
    labelled_scores: DataFrame,
    past_forecasts: DataFrame,
    cases: DataFrame,
) -> DataFrame:
    """Return five KPI rows for each quarter in which ``history`` has a claim.

    ``basis`` is the denominator of ``value``: the number of vehicles under warranty on the
    quarter's first day, service scores, flagged vehicles, forecast points, or reached cases.
    """
    service_score = col("service_capacity_score")
    quarterly_stats = materialize(
        history.filter("claim_date IS NOT NULL")
        .groupBy(_truncate_to_quarter(col("claim_date")))
        .agg(
            finite_sum(COST).alias("cost"),
            count(service_score).alias("rated"),
            avg(service_score).alias("service"),
        )
    )
    predicted_positives = labelled_scores.filter(
        col("risk_score") >= DECISION_THRESHOLD
    )
    score_quarter = _truncate_to_quarter(col("scored_at"))
    forecast_quarter = _truncate_to_quarter(parse_date("forecast_date"))
    prevention_rates = compute_prevention_rates(cases, score_quarter)
    kpis = {
        "cost_per_vehicle": _compute_cost_per_vehicle(quarterly_stats, vehicles),
        "service_score": quarterly_stats.select("quarter", "rated", "service"),
        "precision": _average_by_quarter(
            predicted_positives, score_quarter, col("label")
        ),
        "mape": _average_by_quarter(
            parse_forecast_points(past_forecasts),
            forecast_quarter,
            percent_error("booked", "forecast"),
        ),
        "prevention_rate": prevention_rates.select(
            "quarter", "reached_vehicles", "prevention_rate"
        ),
    }
    kpi_dfs = (df.select(lit(name), "*") for name, df in kpis.items())
    kpi_values = reduce(DataFrame.union, kpi_dfs).toDF(
        "kpi", "quarter", "basis", "value"
    )
    quarter_kpi_grid = quarterly_stats.select(
        "quarter", explode(lit(list(kpis))).alias("kpi")
    )
    yoy_window = Window.partitionBy("kpi", month("quarter")).orderBy(year("quarter"))
    return (
        quarter_kpi_grid.join(kpi_values, ["quarter", "kpi"], "left")
        .fillna(0, ["basis"])
        .withColumn(
            "year_earlier", F.max("value").over(yoy_window.rangeBetween(-1, -1))
        )
        .withColumn("change", col("value") - col("year_earlier"))
    )


def _truncate_to_quarter(timestamp: Column) -> Column:
    return trunc(to_date(timestamp), "quarter").alias("quarter")


def _average_by_quarter(df: DataFrame, quarter: Column, value: Column) -> DataFrame:
    return df.groupBy(quarter).agg(count(value), avg(value))


def _compute_cost_per_vehicle(
    quarterly_stats: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Compute quarterly cost per vehicle under warranty.

    The fleet is treated as one variant. Coverage changes are monthly, so the size of the single
    window partition is bounded by the number of months.
    """
    fleet_key = {"model_variant": lit("all")}
    costs = quarterly_stats.selectExpr(
        "quarter", "quarter AS month", "cost"
    ).withColumns(fleet_key)
    cumulative_window = Window.partitionBy("model_variant").orderBy("month")
    return (
        costs.unionByName(
            coverage_changes(vehicles.withColumns(fleet_key)), allowMissingColumns=True
        )
        .withColumn("covered", zeroifnull(F.sum("change").over(cumulative_window)))
        .filter("quarter IS NOT NULL")
        .select("quarter", "covered", try_divide("cost", "covered"))
    )
