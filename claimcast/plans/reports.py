"""Jobs that report on the stored outputs of earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from claimcast.forecasting.errors import ERRORS
from claimcast.reporting import documents, forecasts, scores
from claimcast.reporting.inputs import read_fleet_runs
from claimcast.sources import run_outputs
from claimcast.sources.sinks import write_table
from claimcast.sources.tables import read_table
from claimcast.sources.workspace import materialize, resolve_output_folder


def stored_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each run's metrics JSON, tolerating malformed input, and derive missing rates."""
    metric_columns = [
        "auc",
        *documents.STORED_RATES,
        "accuracy",
        *documents.MATRIX_RATES,
        *ERRORS,
    ]
    runs = read_table(spark, data_dir, "model_runs")
    return documents.extract_run_metrics(runs).select(
        "run_id", "readable", *metric_columns
    )


def stored_variant_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each run's stationarity and backtest metrics into one row per variant."""
    return documents.extract_variant_metrics(read_table(spark, data_dir, "model_runs"))


def vehicle_risk_ranks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each run's scored vehicles by risk and write the score file."""
    ranks = materialize(
        scores.rank_vehicles(read_table(spark, data_dir, "past_scores"))
    )
    run_outputs.write_scores(ranks, resolve_output_folder(spark, output_dir))
    return ranks


def top_risk_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten highest-risk vehicles in each run."""
    return scores.get_top_vehicles(read_table(spark, data_dir, "past_scores"))


def risk_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's count and share of scored vehicles per risk band (high, medium, low)."""
    return scores.compute_band_shares(
        scores.count_by_band(read_table(spark, data_dir, "past_scores"))
    )


def top_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's top 15 features with their share of total feature importance."""
    return scores.get_top_factors(read_table(spark, data_dir, "past_importances"))


def high_risk_triage_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write outreach queues of each fleet run's high-risk vehicles, partitioned by dealer."""
    queues = scores.triage_queues(
        read_fleet_runs(spark, data_dir, "past_scores"),
        read_table(spark, data_dir, "claims"),
        read_table(spark, data_dir, "dealers"),
    )
    # Hash IDs that are unsafe as partition directory names; dealer_id keeps the original value.
    is_path_safe = r"dealer_id RLIKE r'^[\w-]{1,64}\z'"
    partition_value = expr(
        f"coalesce(IF({is_path_safe}, dealer_id, md5(dealer_id)), '(none)')"
    )
    rebalanced_queues = queues.withColumn("dealer", partition_value).hint(
        "rebalance", "dealer"
    )
    sorted_queues = rebalanced_queues.sortWithinPartitions(
        "dealer", "run_id", "queue_position"
    )
    path = f"{resolve_output_folder(spark, output_dir)}/triage_queues"
    return write_table(sorted_queues, path, partition_by=["dealer"]).drop("dealer")


def _load_monthly_forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.compute_monthly_totals(
        read_table(spark, data_dir, "past_forecasts")
    )


def forecast_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals and month-over-month changes for each run's 12-month forecast."""
    return forecasts.compute_monthly_trend(
        _load_monthly_forecast_totals(spark, data_dir)
    )


def forecast_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run's 12-month forecast: total, mean, stddev, and max and min cost months."""
    return forecasts.summarise_months(_load_monthly_forecast_totals(spark, data_dir))


def projected_cost_by_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's variants by their projected 12-month cost."""
    return forecasts.project_by_variant(read_table(spark, data_dir, "past_forecasts"))
