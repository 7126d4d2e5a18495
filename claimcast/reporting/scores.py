"""Rankings, risk bands and outreach queues from stored risk scores and feature importances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    desc_nulls_last,
    expr,
    isnotnull,
    row_number,
    when,
)

from claimcast.functions.cells import parse_number
from claimcast.functions.columns import explode_pairs
from claimcast.functions.numbers import finite_or_null, percent
from claimcast.functions.scores import (
    RISK_BANDS,
    HIGH_RISK_THRESHOLD,
    risk_band,
    risk_sort_keys,
)
from claimcast.operators.history import get_latest_claims
from claimcast.operators.lookups import join_lookup
from claimcast.operators.ordering import with_rank
from claimcast.sources.workspace import materialize

TOP_VEHICLES = 10
TOP_FACTORS = 15
LEADING_FACTORS = 5


def _parse_scores(past_scores: DataFrame) -> DataFrame:
    return past_scores.withColumn("risk_score", parse_number("risk_score"))


def _top_n_per_run(df: DataFrame, limit: int, *sort_keys: Column) -> DataFrame:
    """Return the top ``limit`` rows per run.

    Spark pushes the limit down to each input partition, which avoids a full sort of large runs.
    """
    position = row_number().over(Window.partitionBy("run_id").orderBy(*sort_keys))
    return df.withColumn("position", position).filter(col("position") <= limit)


def rank_vehicles(past_scores: DataFrame) -> DataFrame:
    """Rank each run's vehicles by their highest valid risk score."""
    top_score_expr = "min(struct(-risk_score AS negated, model_variant IS NULL, model_variant)) AS best"
    vehicle_scores = (
        _parse_scores(past_scores)
        .dropna(subset=["vehicle_id", "risk_score"])
        .groupBy("run_id", "vehicle_id")
        .agg(expr(top_score_expr))
        .selectExpr(
            "run_id", "vehicle_id", "best.model_variant", "-best.negated AS risk_score"
        )
    )
    return with_rank(
        materialize(vehicle_scores), "risk_rank", risk_sort_keys(), by=["run_id"]
    )


def get_top_vehicles(past_scores: DataFrame, limit: int = TOP_VEHICLES) -> DataFrame:
    """Return the rows with the highest risk scores in each run."""
    sort_keys = [
        desc_nulls_last("risk_score"),
        asc_nulls_last("vehicle_id"),
        asc_nulls_last("model_variant"),
    ]
    return _top_n_per_run(_parse_scores(past_scores), limit, *sort_keys).select(
        "run_id", "position", "vehicle_id", "model_variant", "risk_score"
    )


def count_by_band(past_scores: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count each run's rows per risk band (``high_risk`` etc.), alongside any ``extra_aggs``."""
    count_aggs = [
        count_if(col("band") == band).alias(f"{band}_risk") for band in RISK_BANDS
    ]
    banded_scores = _parse_scores(past_scores).withColumn(
        "band", risk_band("risk_score")
    )
    return banded_scores.groupBy("run_id").agg(*extra_aggs, *count_aggs)


def compute_band_shares(band_counts: DataFrame) -> DataFrame:
    """Unpivot :func:`count_by_band` into each band's count and share of the run's banded rows."""
    count_columns = {band: col(f"{band}_risk") for band in RISK_BANDS}
    total_count = sum(count_columns.values()).alias("banded")
    bands = band_counts.select(
        "run_id", total_count, explode_pairs(count_columns, "band", "vehicles")
    )
    return bands.withColumn("share_pct", percent("vehicles", "banded")).drop("banded")


def get_top_factors(past_importances: DataFrame, limit: int = TOP_FACTORS) -> DataFrame:
    """Return each run's top features with their percentage of total and top-five importance."""
    features = past_importances.withColumn("importance", finite_or_null("importance"))
    totals = features.groupBy("run_id").agg(F.sum("importance").alias("total"))
    sort_keys = [desc_nulls_last("importance"), asc_nulls_last("feature")]
    is_top5 = col("position") <= LEADING_FACTORS
    top5_total = F.sum(when(is_top5, col("importance")))
    return (
        _top_n_per_run(features, limit, *sort_keys)
        .withColumn("leading_total", top5_total.over(Window.partitionBy("run_id")))
        .join(totals, "run_id")
        .select(
            "run_id",
            "position",
            "feature",
            "importance",
            _importance_percent("total").alias("importance_pct"),
            when(is_top5, _importance_percent("leading_total")).alias("top5_pct"),
        )
    )


def _importance_percent(total_column: str) -> Column:
    return when(col(total_column) > 0, percent("importance", total_column)).otherwise(
        0.0
    )


def triage_queues(
    past_scores: DataFrame, claims: DataFrame, dealers: DataFrame
) -> DataFrame:
    """Assign each run's high-risk vehicles to their latest dealer's queue, highest risk first."""
    high_risk_vehicles = (
        _parse_scores(past_scores)
        .filter(isnotnull("vehicle_id") & (col("risk_score") > HIGH_RISK_THRESHOLD))
        .groupBy("run_id", "vehicle_id")
        .agg(F.max("risk_score").alias("risk_score"))
    )
    visit_columns = ["dealer_id", "claim_date"]
    latest_visits = get_latest_claims(
        claims.dropna(subset=visit_columns), visit_columns
    )
    queue_entries = materialize(
        join_lookup(
            high_risk_vehicles.join(latest_visits, "vehicle_id", "left"),
            dealers,
            ["dealer_id"],
        )
        .withColumnRenamed("claim_date", "last_claim_date")
        .select(
            "run_id",
            "vehicle_id",
            "risk_score",
            "dealer_id",
            "dealer_name",
            "last_claim_date",
        )
    )
    return with_rank(
        queue_entries, "queue_position", risk_sort_keys(), by=["run_id", "dealer_id"]
    )
