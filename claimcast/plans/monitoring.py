"""Monitoring jobs that evaluate stored scores and forecasts against actual outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimcast.functions.scores import rates
from claimcast.operators.channels import KEPT, reconcile_channels
from claimcast.operators.lookups import join_lookup
from claimcast.reporting import forecasts
from claimcast.reporting.inputs import read_fleet_runs
from claimcast.reporting.targets import compute_quarterly_kpis
from claimcast.risk import metrics
from claimcast.risk.outcomes import (
    compute_band_outcomes,
    label_scores,
    filter_valid_scores,
)
from claimcast.risk.outreach import (
    OUTREACH_DAYS,
    compute_prevention_rates,
    build_triage_cases,
)
from claimcast.sources.schemas import CLAIMS
from claimcast.sources.sinks import write_table
from claimcast.sources.tables import read_claim_sources, read_table
from claimcast.sources.workspace import materialize, resolve_output_folder


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_scores(read_table(spark, data_dir, "past_scores", row_ids=True))


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    claims = read_table(spark, data_dir, "claims", row_ids=True)
    return label_scores(_scores(spark, data_dir), claims)


def _load_triage_cases(
    spark: SparkSession, data_dir: str, outreach_days: int
) -> DataFrame:
    contacts = read_table(spark, data_dir, "outreach_contacts")
    claims = read_table(spark, data_dir, "claims", row_ids=True)
    return build_triage_cases(_scores(spark, data_dir), contacts, claims, outreach_days)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scoring run's confusion matrix and derived metrics from subsequent claims."""
    primary_metrics = rates("accuracy", "precision", "recall", "f1")
    diagnostic_metrics = rates(
        "specificity", "false_positive_rate", "false_negative_rate"
    )
    counts = metrics.confusion_counts(
        _load_labelled_scores(spark, data_dir), ["run_id"]
    )
    return counts.select("*", *primary_metrics, *diagnostic_metrics)


def roc_auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scoring run's exact ROC AUC, using subsequent claims as ground truth."""
    return metrics.evaluate(
        _load_labelled_scores(spark, data_dir), ["run_id"]
    ).selectExpr("run_id", "fn + tp AS positives", "tn + fp AS negatives", "auc_roc")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pooled ROC AUC of each run scope from score histograms."""
    scopes = read_table(spark, data_dir, "model_runs").select("run_id", "run_scope")
    scores_with_scope = join_lookup(
        _scores(spark, data_dir), scopes, ["run_id"], "inner"
    )
    scores = materialize(scores_with_scope.drop("run_id", "model_variant"))
    labelled = label_scores(scores, read_table(spark, data_dir, "claims", row_ids=True))
    return metrics.estimate_auc(labelled, ["run_scope"], scores)


def threshold_tuning_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall per run and threshold, flagging each run's best F1."""
    return metrics.sweep_thresholds(_load_labelled_scores(spark, data_dir), ["run_id"])


def risk_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and cumulative gain per run and risk decile, to plan outreach capacity."""
    return metrics.decile_lift(_load_labelled_scores(spark, data_dir), ["run_id"])


def risk_band_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the subsequent claim rate and cost per run and risk band (high, medium, low)."""
    claims = read_table(spark, data_dir, "claims")
    return compute_band_outcomes(_scores(spark, data_dir), claims, ["run_id"])


def triage_prevention_rate(
    spark: SparkSession, data_dir: str, outreach_days: int = OUTREACH_DAYS
) -> DataFrame:
    """Compare claim rates per run for high-risk vehicles that dealers did and did not reach."""
    return compute_prevention_rates(
        _load_triage_cases(spark, data_dir, outreach_days), "run_id"
    )


def quarterly_kpi_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    outreach_days: int = OUTREACH_DAYS,
) -> DataFrame:
    """Report quarterly cost, service, precision, MAPE and prevention KPIs, year on year."""
    records = reconcile_channels(*read_claim_sources(spark, data_dir, CLAIMS.names))
    report = compute_quarterly_kpis(
        records.filter(records.status == KEPT),
        read_table(spark, data_dir, "vehicles"),
        _load_labelled_scores(spark, data_dir),
        read_table(spark, data_dir, "past_forecasts"),
        _load_triage_cases(spark, data_dir, outreach_days),
    )
    return write_table(
        report, f"{resolve_output_folder(spark, output_dir)}/quarterly_targets"
    )


def forecast_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and MAPE of stored forecasts against booked costs per run and variant."""
    return forecasts.compute_errors_by_variant(
        read_table(spark, data_dir, "past_forecasts")
    )


def forecast_error_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each run's forecast errors over its variants."""
    return forecasts.compute_errors_by_run(
        read_table(spark, data_dir, "past_forecasts")
    )


def forecast_interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of booked costs within each run's 80% and 95% prediction intervals."""
    return forecasts.compute_interval_coverage(
        read_table(spark, data_dir, "past_forecasts")
    )


def last_window_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fleet forecast's first three months with the variant's last three actuals."""
    fleet_forecasts = read_fleet_runs(spark, data_dir, "past_forecasts")
    return forecasts.compare_last_window(
        fleet_forecasts, read_table(spark, data_dir, "claims")
    )


def budget_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and cumulative variance per variant, using fleet forecasts as budgets."""
    fleet_forecasts = read_fleet_runs(spark, data_dir, "past_forecasts")
    return forecasts.compute_budget_variance(
        fleet_forecasts, read_table(spark, data_dir, "claims")
    )
