"""Dealer outreach effectiveness: compare the claims of reached and unreached high-risk vehicles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    lower,
    trim,
    try_divide,
    when,
)

from claimcast.functions.numbers import finite_sum
from claimcast.functions.scores import HIGH_RISK_THRESHOLD
from claimcast.operators.lookups import join_lookup
from claimcast.risk.outcomes import with_claims_in_horizon, with_next_claim
from claimcast.sources.tables import ROW_ID, with_row_ids

OUTREACH_DAYS = 14
NO_ANSWER = "no_answer"

_CASE_KEY_COLUMNS = ["run_id", "vehicle_id"]


def build_triage_cases(
    scores: DataFrame,
    contacts: DataFrame,
    claims: DataFrame,
    outreach_days: int = OUTREACH_DAYS,
) -> DataFrame:
    """Return ``scored_at``, ``group``, ``claims`` and ``cost`` per run and high-risk vehicle.

    A case opens at its first high-risk score. A vehicle that claims during the outreach window is
    'early': it had less time to be reached, and would inflate the unreached group's claim rate.
    The others are 'reached' if a contact was answered during the window, and 'unreached' otherwise.
    """
    high_risk = scores.filter(col("risk_score") > HIGH_RISK_THRESHOLD).groupBy(
        *_CASE_KEY_COLUMNS
    )
    case_starts = high_risk.agg(F.min("scored_at").alias("scored_at"))
    window = col("scored_at"), expr(f"scored_at + INTERVAL {outreach_days} DAYS")
    is_early = col("next_claim_date").between(*window).alias("early")
    cases = with_row_ids(
        with_next_claim(with_row_ids(case_starts), claims).select(
            *case_starts.columns, is_early
        )
    )

    answered = contacts.filter(~lower(trim("action")).eqNullSafe(NO_ANSWER))
    case_contacts = join_lookup(
        answered, cases.drop(ROW_ID), _CASE_KEY_COLUMNS, "inner", row_id="contact_id"
    )
    reached = (
        case_contacts.filter(col("contacted_at").between(*window))
        .groupBy(*_CASE_KEY_COLUMNS)
        .count()
    )
    group = when(col("early"), "early").when(isnotnull("count"), "reached")
    return (
        with_claims_in_horizon(cases, claims)
        .join(reached, _CASE_KEY_COLUMNS, "left")
        .select(
            *_CASE_KEY_COLUMNS,
            "scored_at",
            group.otherwise("unreached").alias("group"),
            "claims",
            "cost",
        )
    )


def compute_prevention_rates(cases: DataFrame, group_by: Column | str) -> DataFrame:
    """Compute reached and unreached claim rates and costs, and the relative rate reduction."""
    aggregates = [count_if(col("group") == "early").alias("early_claimants")]
    for name in ("reached", "unreached"):
        in_group = col("group") == name
        vehicles = count_if(in_group)
        claimants = count_if(in_group & (col("claims") > 0))
        aggregates += [
            vehicles.alias(f"{name}_vehicles"),
            claimants.alias(f"{name}_claimed"),
            try_divide(claimants, vehicles).alias(f"{name}_rate"),
            finite_sum(when(in_group, col("cost"))).alias(f"{name}_cost"),
        ]
    prevention_rate = 1 - try_divide("reached_rate", "unreached_rate")
    return (
        cases.groupBy(group_by)
        .agg(*aggregates)
        .withColumn("prevention_rate", prevention_rate)
    )
