"""Build the analysis report: headline metrics and formatted sections for each stored run."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    format_string,
    isnotnull,
    lit,
    map_from_arrays,
    min_by,
    posexplode,
    row_number,
    size,
    when,
)

from claimcast.functions.formatting import (
    month_text,
    format_number,
    format_or_na,
    percent_bar,
    percent_text,
    rupee_change_text,
    rupee_text,
)
from claimcast.functions.numbers import finite_or_null
from claimcast.functions.scores import RISK_BANDS
from claimcast.reporting.documents import extract_run_metrics
from claimcast.reporting.forecasts import (
    compute_monthly_trend,
    compute_monthly_totals,
    summarise_months,
)
from claimcast.reporting.inputs import StoredRuns
from claimcast.reporting.scores import (
    count_by_band,
    compute_band_shares,
    get_top_factors,
    get_top_vehicles,
)
from claimcast.session import run_concurrently
from claimcast.sources.workspace import materialize

SECTION_TITLES = {
    "metrics": "Model quality",
    "risk_factors": "Top risk factors",
    "top_vehicles": "Riskiest vehicles",
    "risk_bands": "Risk bands",
    "monthly_forecast": "Cost forecast by month",
    "forecast_summary": "Forecast summary",
    "month_over_month": "Change from month to month",
    "coverage": "Scored data",
}

_SCORE_METRICS = ("records", "vehicles", *(f"{band}_risk" for band in RISK_BANDS))
_HEADLINE_METRICS = (
    *_SCORE_METRICS,
    "auc",
    "accuracy",
    "mape",
    "top_feature",
    "forecast_total",
)


class Report:
    """Report builder that materializes per-run aggregates once for the headlines and sections."""

    def __init__(self, runs: StoredRuns) -> None:
        self._runs = runs
        # If the score file has no vehicle_id column, count each row as a distinct vehicle.
        vehicle_count = (
            count_distinct("vehicle_id") if runs.scores_name_vehicles else count("*")
        )
        count_aggs = count("*").alias("records"), vehicle_count.alias("vehicles")
        self._metrics, self._scores, self._months = run_concurrently(
            runs.metrics.sparkSession,
            lambda: materialize(extract_run_metrics(runs.metrics)),
            lambda: materialize(count_by_band(runs.scores, *count_aggs)),
            lambda: materialize(compute_monthly_totals(runs.forecast)),
        )

    def headlines(self) -> DataFrame:
        """Return one row of headline metrics per run.

        If a run lacks any input, it is listed in ``missing_inputs`` and all metrics are null.
        """
        is_valid = isnotnull("feature") & isnotnull(finite_or_null("importance"))
        top_feature = min_by(
            "feature", when(is_valid, expr("struct(-importance, feature)"))
        )
        importance_summary = self._runs.importance.groupBy("run_id").agg(
            count("*").alias("importance_rows"), top_feature.alias("top_feature")
        )
        forecast_counts = self._runs.forecast.groupBy("run_id").agg(
            count("*").alias("forecast_rows")
        )
        forecast_totals = self._months.groupBy("run_id").agg(
            F.sum("forecast").alias("forecast_total")
        )
        missing_conditions = {
            "metrics": "NOT stored",
            "scores": "records IS NULL",
            "forecast": "forecast_rows IS NULL",
            "importance": "importance_rows IS NULL",
        }
        missing_inputs = array(
            *(
                when(expr(condition), kind)
                for kind, condition in missing_conditions.items()
            )
        )
        metrics_df = self._metrics
        for per_run_df in (
            self._scores,
            forecast_counts,
            forecast_totals,
            importance_summary,
        ):
            metrics_df = metrics_df.join(per_run_df, "run_id", "left")
        is_complete = size("missing_inputs") == 0
        return metrics_df.withColumn(
            "missing_inputs", array_compact(missing_inputs)
        ).select(
            "run_id",
            "missing_inputs",
            *(when(is_complete, col(name)).alias(name) for name in _HEADLINE_METRICS),
        )

    def lines(self) -> DataFrame:
        """Return all formatted report lines: ``run_id, section, position, label, value, note``."""
        sections = {**self._claim_sections(), **self._cost_sections()}
        section_dfs = (
            sections[name].withColumn("section", lit(name)) for name in SECTION_TITLES
        )
        return reduce(DataFrame.union, section_dfs)

    def _claim_sections(self) -> dict[str, DataFrame]:
        metrics = {
            "Accuracy": percent_text("accuracy"),
            "ROC AUC": format_number("auc"),
            "Precision": format_number("precision"),
            "Recall": format_number("recall"),
            "F1": format_number("f1"),
            "True negatives": format_number("tn", 0),
            "False positives": format_number("fp", 0),
            "False negatives": format_number("fn", 0),
            "True positives": format_number("tp", 0),
            "Sensitivity": format_number("sensitivity"),
            "Specificity": format_number("specificity"),
            "False positive rate": format_number("false_positive_rate"),
            "False negative rate": format_number("false_negative_rate"),
            "Best settings": format_or_na("best_params"),
            "Best cross-validated AUC": format_number("cv_best_auc"),
            "Forecast RMSE": rupee_text("rmse"),
            "Forecast MAE": rupee_text("mae"),
            "Forecast MAPE": format_number("mape", unit="%"),
        }
        coverage = {
            "Vehicles": format_number("vehicles", 0),
            "Records": format_number("records", 0),
        }
        band_position = array_position(lit(list(RISK_BANDS)), col("band"))
        return {
            "metrics": _unpivot_to_report_lines(self._metrics, metrics),
            "coverage": _unpivot_to_report_lines(self._scores, coverage),
            "risk_factors": _to_report_lines(
                get_top_factors(self._runs.importance),
                format_or_na("feature"),
                format_number("importance_pct", unit="%"),
                percent_bar("importance_pct"),
            ),
            "top_vehicles": _to_report_lines(
                get_top_vehicles(self._runs.scores),
                format_or_na("vehicle_id"),
                percent_text("risk_score"),
                format_or_na("model_variant"),
            ),
            "risk_bands": _to_report_lines(
                compute_band_shares(self._scores).withColumn("position", band_position),
                col("band"),
                format_number("vehicles", 0),
                format_number("share_pct", unit="%"),
            ),
        }

    def _cost_sections(self) -> dict[str, DataFrame]:
        position = row_number().over(Window.partitionBy("run_id").orderBy("month"))
        trend_df = compute_monthly_trend(self._months).withColumn("position", position)
        month_label = col("month_label")

        def format_month_with_cost(prefix: str) -> Column:
            month_name = month_text(f"{prefix}_month", full_name=True)
            return format_string("%s (%s)", month_name, rupee_text(f"{prefix}_cost"))

        summary = {
            "Total": rupee_text("total_cost"),
            "Monthly mean": rupee_text("mean_cost"),
            "Standard deviation": rupee_text("std_cost"),
            "Dearest month": format_month_with_cost("peak"),
            "Cheapest month": format_month_with_cost("low"),
            "Range": concat_ws(" to ", rupee_text("low_cost"), rupee_text("peak_cost")),
        }
        return {
            "monthly_forecast": _to_report_lines(
                trend_df, month_label, rupee_text("total_cost"), lit("")
            ),
            "forecast_summary": _unpivot_to_report_lines(
                summarise_months(self._months), summary
            ),
            "month_over_month": _to_report_lines(
                trend_df, month_label, rupee_change_text("delta"), format_or_na("trend")
            ),
        }


def _to_report_lines(
    df: DataFrame, label: Column, value: Column, note: Column
) -> DataFrame:
    return df.select(
        "run_id",
        "position",
        label.alias("label"),
        value.alias("value"),
        note.alias("note"),
    )


def _unpivot_to_report_lines(
    per_run_df: DataFrame, values_by_label: Mapping[str, Column]
) -> DataFrame:
    """Unpivot a DataFrame with one row per run into one report line per run and label."""
    entries = map_from_arrays(
        lit(list(values_by_label)), array(*values_by_label.values())
    )
    exploded_df = per_run_df.select(
        "run_id", posexplode(entries).alias("place", "label", "value")
    )
    return exploded_df.selectExpr(
        "run_id", "place + 1 AS position", "label", "value", "'' AS note"
    )
