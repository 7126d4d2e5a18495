"""Summaries of stored cost forecasts and their accuracy against actual costs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lag,
    lit,
    negative,
    row_number,
    size,
    when,
)

from claimcast.forecasting.errors import (
    ERRORS,
    error_aggregates,
    mean_errors,
    percent_error,
)
from claimcast.forecasting.panel import (
    PANEL_KEYS,
    panel_to_series,
    panel_columns,
    build_monthly_panel,
    aggregate_monthly_costs,
)
from claimcast.functions.cells import parse_date, parse_number
from claimcast.functions.dates import month_start
from claimcast.functions.formatting import month_text
from claimcast.functions.numbers import finite_or_null, round_currency, percent
from claimcast.operators.ordering import OrderedGroups, group_total, position
from claimcast.sources.schemas import BOUND_COLUMNS
from claimcast.sources.workspace import materialize

REPORTED_MONTHS = 12
COMPARED_MONTHS = 3
RUPEES_PER_LAKH = 100_000


def _sum_forecasts_by_month(
    past_forecasts: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Sum ``forecast`` per group and ``month``, ignoring rows with an invalid date or amount."""
    return (
        past_forecasts.select(
            *group_keys,
            month_start(parse_date("forecast_date")).alias("month"),
            parse_number("forecasted_cost").alias("forecast"),
        )
        .groupBy(*group_keys, "month")
        .agg(F.sum("forecast").alias("forecast"))
        .dropna(subset=["month", "forecast"])
    )


def _limit_to_reported_months(monthly_df: DataFrame) -> DataFrame:
    month_rank = row_number().over(Window.partitionBy("run_id").orderBy("month"))
    return (
        monthly_df.withColumn("place", month_rank)
        .filter(f"place <= {REPORTED_MONTHS}")
        .drop("place")
    )


def compute_monthly_totals(past_forecasts: DataFrame) -> DataFrame:
    """Sum ``forecast`` across variants for each run's first twelve months with a forecast."""
    return _limit_to_reported_months(
        _sum_forecasts_by_month(past_forecasts, ["run_id"])
    )


def compute_monthly_trend(monthly_totals: DataFrame) -> DataFrame:
    """Compute month-over-month changes from the output of :func:`compute_monthly_totals`."""
    run_window = Window.partitionBy("run_id").orderBy("month")
    delta = col("delta")
    trend = when(delta > 0, "up").when(delta < 0, "down").when(delta == 0, "flat")
    return (
        monthly_totals.select(
            "run_id",
            "month",
            month_text("month").alias("month_label"),
            round_currency("forecast").alias("total_cost"),
        )
        .withColumn(
            "delta",
            round_currency(col("total_cost") - lag("total_cost").over(run_window)),
        )
        .withColumn("trend", trend)
    )


def summarise_months(monthly_totals: DataFrame) -> DataFrame:
    """Aggregate :func:`compute_monthly_totals` per run: sum, mean, stddev, max and min."""
    return (
        monthly_totals.withColumn("cost", round_currency("forecast"))
        .groupBy("run_id")
        .agg(
            expr("int(count(*)) AS months"),
            expr("sum(cost) AS total_cost"),
            expr("avg(cost) AS mean_cost"),
            expr("IF(min(cost) = max(cost), 0, stddev_samp(cost)) AS std_cost"),
            expr("min_by(month, struct(-cost, month)) AS peak_month"),
            expr("max(cost) AS peak_cost"),
            expr("min_by(month, struct(cost, month)) AS low_month"),
            expr("min(cost) AS low_cost"),
        )
    )


def project_by_variant(past_forecasts: DataFrame) -> DataFrame:
    """Rank each run's variants by projected cost over the run's first twelve months."""
    monthly_forecasts = _sum_forecasts_by_month(
        past_forecasts, ["run_id", "model_variant"]
    )
    reported_months = _limit_to_reported_months(
        monthly_forecasts.select("run_id", "month").distinct()
    )
    projected_costs = (
        monthly_forecasts.filter("model_variant IS NOT NULL")
        .join(reported_months, ["run_id", "month"], "left_semi")
        .groupBy("run_id", "model_variant")
        .agg(round_currency(F.sum("forecast")).alias("projected_cost"))
    )
    sort_keys = [negative("projected_cost"), "model_variant"]
    return (
        OrderedGroups.of(materialize(projected_costs), ["run_id"], sort_keys)
        .with_columns(cost_rank=position(), run_cost=group_total("projected_cost"))
        .rows()
        .select(
            "run_id",
            "model_variant",
            "projected_cost",
            expr(f"projected_cost / {RUPEES_PER_LAKH} AS projected_lakhs"),
            percent("projected_cost", round_currency("run_cost")).alias("share_pct"),
            expr("int(cost_rank) AS cost_rank"),
        )
    )


def parse_forecast_points(past_forecasts: DataFrame) -> DataFrame:
    """Add numeric ``booked`` and ``forecast`` columns. A row needs both to be evaluated."""
    booked_cost = when(isnotnull("model_variant"), finite_or_null("booked_cost"))
    return past_forecasts.withColumns(
        {"booked": booked_cost, "forecast": parse_number("forecasted_cost")}
    )


def _compute_errors_by_series(past_forecasts: DataFrame) -> DataFrame:
    """Compute error metrics per run and variant, including those with no valid data points."""
    points = parse_forecast_points(past_forecasts)
    return points.groupBy("run_id", "model_variant").agg(
        count(expr("booked - forecast")).alias("points"),
        count(percent_error("booked", "forecast")).alias("mape_points"),
        *error_aggregates("booked", "forecast"),
    )


def compute_errors_by_variant(past_forecasts: DataFrame) -> DataFrame:
    """Compute RMSE, MAE and MAPE per run and variant against the costs booked later."""
    return (
        _compute_errors_by_series(past_forecasts)
        .filter("points > 0")
        .select(
            "run_id", "model_variant", "points", "rmse", "mae", "mape_points", "mape"
        )
    )


def compute_errors_by_run(past_forecasts: DataFrame) -> DataFrame:
    """Macro-average each run's error metrics, weighting all variants equally."""
    return (
        _compute_errors_by_series(past_forecasts)
        .groupBy("run_id")
        .agg(
            count("mae").alias("variants"),
            count("mape").alias("mape_variants"),
            *mean_errors(),
        )
        .select("run_id", "variants", "rmse", "mae", "mape_variants", "mape")
    )


def compute_interval_coverage(past_forecasts: DataFrame) -> DataFrame:
    """Compute each run's share of booked costs within its prediction intervals (inclusive)."""
    amount_columns = ["booked_cost", *BOUND_COLUMNS]
    coverage_aggs = [
        expr(
            f"100 * count_if(booked_cost BETWEEN lower_ci_{level} AND upper_ci_{level}) / count(*)"
        ).alias(f"inside_{level}_pct")
        for level in (80, 95)
    ]
    return (
        past_forecasts.select(
            "run_id", *(finite_or_null(name).alias(name) for name in amount_columns)
        )
        .dropna(subset=amount_columns)
        .groupBy("run_id")
        .agg(
            count("*").alias("points"),
            *coverage_aggs,
            expr("count_if(booked_cost > upper_ci_95) AS above_95"),
            expr("avg(upper_ci_95 - lower_ci_95) AS mean_width_95"),
        )
    )


def _sum_by_variant_and_month(past_forecasts: DataFrame) -> DataFrame:
    variant_forecasts = past_forecasts.filter("model_variant IS NOT NULL")
    return _sum_forecasts_by_month(variant_forecasts, ["run_id", "model_variant"])


def compute_budget_variance(past_forecasts: DataFrame, claims: DataFrame) -> DataFrame:
    """Compare monthly forecasts with actual claim costs, through the month of the latest claim."""
    latest_month = claims.agg(month_start(F.max("claim_date"))).scalar()
    cumulative_window = Window.partitionBy("run_id", "model_variant").orderBy("month")
    return (
        _sum_by_variant_and_month(past_forecasts)
        .filter(col("month") <= latest_month)
        .join(
            aggregate_monthly_costs(claims.select(*panel_columns())),
            list(PANEL_KEYS),
            "left",
        )
        .select(
            "run_id",
            *PANEL_KEYS,
            round_currency("forecast").alias("budget"),
            round_currency(coalesce("cost", lit(0.0))).alias("actual"),
        )
        .withColumn("variance", round_currency(expr("actual - budget")))
        .withColumn(
            "running_variance",
            round_currency(F.sum("variance").over(cumulative_window)),
        )
        .withColumn("variance_pct", percent("variance", "budget"))
    )


def compare_last_window(
    past_forecasts: DataFrame, claims: DataFrame, window_months: int = COMPARED_MONTHS
) -> DataFrame:
    """Compare each forecast's first months with the variant's latest actuals, aligned by position.

    Error metrics are null unless the actuals span at least twice ``window_months`` and the
    forecast has at least ``window_months`` months.
    """
    forecasts = (
        _sum_by_variant_and_month(past_forecasts)
        .groupBy("run_id", "model_variant")
        .agg(
            expr(
                "sort_array(collect_list(struct(month, forecast))).forecast AS forecast"
            )
        )
        .withColumn("forecast", F.slice("forecast", 1, window_months))
    )
    actuals = panel_to_series(build_monthly_panel(claims)).select(
        "model_variant",
        size("costs").alias("n_months"),
        F.slice("costs", -window_months, window_months).alias("actual"),
    )
    is_comparable = (
        f"n_months >= {2 * window_months} AND size(forecast) = {window_months}"
    )
    group_keys = ["run_id", "model_variant", "n_months"]
    return (
        forecasts.join(actuals, "model_variant")
        .selectExpr(
            *group_keys,
            f"inline_outer(IF({is_comparable}, arrays_zip(actual, forecast), NULL))",
        )
        .groupBy(*group_keys)
        .agg(*error_aggregates("actual", "forecast"))
        .select(*group_keys, *ERRORS)
    )
