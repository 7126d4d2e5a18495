"""Claim outcomes observed after a vehicle was scored.

Joining scores to claims on the vehicle is a many-to-many join that explodes for high-volume
accounts. Instead, scores and claims are unioned into one timeline per vehicle, and a running
aggregate attaches the claims to the scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, when

from claimcast.functions.cells import parse_number
from claimcast.functions.dates import (
    HORIZON_DAYS,
    SECONDS_PER_DAY,
    epoch_micros,
    within_horizon,
)
from claimcast.functions.numbers import finite_or_null, finite_sum
from claimcast.functions.scores import risk_band
from claimcast.operators.ordering import OrderedGroups, running_min, running_sum
from claimcast.sources.schemas import COST
from claimcast.sources.tables import ROW_ID, with_row_ids
from claimcast.sources.workspace import materialize


def filter_valid_scores(past_scores: DataFrame) -> DataFrame:
    """Parse ``risk_score`` as a number and drop rows without a vehicle, time or valid score."""
    parsed = past_scores.withColumn("risk_score", parse_number("risk_score"))
    return parsed.dropna(subset=["vehicle_id", "scored_at", "risk_score"])


def label_scores(
    scores: DataFrame, claims: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Add ``label``: 1 if the vehicle claimed strictly after ``scored_at``, within the horizon."""
    outcomes = with_next_claim(scores, claims, horizon_days)
    label = isnotnull("next_claim_date").cast("int")
    return outcomes.withColumn("label", label).drop("next_claim_date")


def with_next_claim(
    scores: DataFrame, claims: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Add ``next_claim_date``: the first claim after ``scored_at``, if within the horizon."""
    candidate_claims = _filter_to_scored_period(claims, scores, horizon_days)
    timeline = with_row_ids(scores).unionByName(
        with_row_ids(candidate_claims, keep=["vehicle_id", "claim_date"]),
        allowMissingColumns=True,
    )
    # Sort newest first, with scores before claims on ties, so a score only sees later claims.
    sort_keys = [coalesce("scored_at", "claim_date"), isnotnull("scored_at"), ROW_ID]
    in_horizon = within_horizon("scored_at", "next_claim_date", horizon_days)
    return (
        OrderedGroups.of(timeline, ["vehicle_id"], sort_keys, descending=True)
        .with_columns(next_claim_date=running_min("claim_date"))
        .rows()
        .filter("scored_at IS NOT NULL")
        .withColumn("next_claim_date", when(in_horizon, col("next_claim_date")))
        .drop("claim_date", ROW_ID)
    )


def compute_band_outcomes(
    scores: DataFrame,
    claims: DataFrame,
    group_by: Sequence[str],
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Compute the count, rate and cost of scores followed by a claim, per group and risk band."""
    scores_with_ids = with_row_ids(
        scores, keep=[*group_by, "vehicle_id", "scored_at", "risk_score"]
    )
    return (
        with_claims_in_horizon(scores_with_ids, claims, horizon_days)
        .groupBy(*group_by, risk_band("risk_score").alias("band"))
        .agg(
            expr("sum(copies) AS scored"),
            expr("sum(IF(claims > 0, copies, 0)) AS claimed"),
            expr("sum(IF(claims > 0, copies, 0)) / sum(copies) AS claim_rate"),
            expr("sum(risk_score * copies) / sum(copies) AS mean_score"),
            expr("sum(cost) AS claim_cost"),
        )
    )


def _filter_to_scored_period(
    claims: DataFrame, scores: DataFrame, horizon_days: int
) -> DataFrame:
    """Keep claims that could fall in a score's horizon. Literal bounds allow predicate pushdown."""
    earliest, latest = scores.agg(F.min("scored_at"), F.max("scored_at")).first()
    if earliest is None:
        return claims.limit(0)
    end = f"TIMESTAMP_NTZ '{latest}' + INTERVAL {horizon_days + 1} DAYS"
    in_period = f"claim_date > TIMESTAMP_NTZ '{earliest}' AND claim_date < {end}"
    return claims.filter("vehicle_id IS NOT NULL").filter(in_period)


def with_claims_in_horizon(
    scores: DataFrame, claims: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Deduplicate scores, adding ``copies`` and their total in-horizon ``claims`` and ``cost``.

    Time is bucketed into periods as long as the horizon. A score's horizon then covers the rest of
    its own period, summed backwards from the end, and the start of the next, summed forwards. Both
    are running sums, which avoids subtracting one large total from another.
    """
    period_us = (horizon_days + 1) * SECONDS_PER_DAY * 1_000_000
    score_columns = [name for name in scores.columns if name != ROW_ID]
    distinct_claims = (
        _filter_to_scored_period(claims, scores, horizon_days)
        .select(
            "claim_id", "vehicle_id", "claim_date", finite_or_null(COST).alias(COST)
        )
        .distinct()
        .withColumnRenamed("claim_id", ROW_ID)
    )
    timeline = (
        scores.unionByName(materialize(distinct_claims), allowMissingColumns=True)
        .withColumn("micros", epoch_micros(coalesce("scored_at", "claim_date")))
        .selectExpr("*", "explode(array(-1, 1)) AS direction")
        .selectExpr(
            "*",
            "scored_at IS NULL AS is_claim",
            f"pmod(micros, {period_us}) AS into_period",
            f"(micros - into_period) DIV {period_us} + IF(is_claim OR direction < 0, 0, 1) AS period",
        )
    )
    sort_keys = [expr("direction * into_period"), "is_claim", ROW_ID]
    return (
        OrderedGroups.of(timeline, ["vehicle_id", "period", "direction"], sort_keys)
        .with_columns(
            claims=running_sum(col("is_claim").cast("int")), cost=running_sum(COST)
        )
        .rows()
        .filter("NOT is_claim")
        .groupBy(*score_columns)
        .agg(
            expr("count_if(direction > 0) AS copies"),
            F.sum("claims").alias("claims"),
            finite_sum("cost").alias("cost"),
        )
    )
