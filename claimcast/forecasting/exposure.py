"""Exposure-based warranty analysis: first-claim survival curves and reserve estimates.

A vehicle's age is the number of calendar months since its warranty start month. Its observation
window is the part of its warranty covered by the claim records: from ``observed_from`` (default:
the month of the first claim) to the month of the last claim. Months outside that range are
unobserved, not claim-free. For the same reason, the input must include claims from all sales
channels. Claims are aggregated by vehicle and month before the join to the vehicle master, and by
age afterwards, so the number of months bounds the rows per join key and window partition.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    product,
    try_divide,
    when,
)

from claimcast.functions.dates import month_start, calendar_months_between
from claimcast.functions.numbers import finite_or_null, finite_sum
from claimcast.sources.schemas import COST
from claimcast.sources.workspace import materialize


def _get_observed_warranties(
    vehicles: DataFrame, claims: DataFrame, observed_from: datetime.date | None
) -> DataFrame:
    """Return the warranties that overlap the observation window.

    Each is observed from ``entry_age`` to ``seen_age`` and expires at ``last_age``.
    """
    start = "warranty_start_date"
    claim_month = month_start("claim_date")
    first, last = claims.agg(F.min(claim_month), F.max(claim_month)).first()
    obs_start, obs_end = (
        lit(month).cast("date") for month in (observed_from or first, last)
    )
    return (
        vehicles.filter(
            isnotnull("model_variant") & (col("warranty_end_date") >= col(start))
        )
        .filter(calendar_months_between(start, obs_end) >= 0)
        .withColumn("last_age", calendar_months_between(start, "warranty_end_date"))
        .withColumn(
            "entry_age", greatest(calendar_months_between(start, obs_start), lit(0))
        )
        .withColumn(
            "seen_age", least("last_age", calendar_months_between(start, obs_end))
        )
        .filter("entry_age <= seen_age")
        .select(
            "vehicle_id", "model_variant", start, "entry_age", "seen_age", "last_age"
        )
    )


def _with_claim_ages(warranties: DataFrame, vehicle_months: DataFrame) -> DataFrame:
    """Left join warranties to claim months; ``age`` is null outside the observation window."""
    age = calendar_months_between("warranty_start_date", "month")
    joined = warranties.join(vehicle_months, "vehicle_id", "left")
    return joined.withColumn(
        "age", when(age.between(col("entry_age"), col("seen_age")), age)
    )


def survival_curves(
    claims: DataFrame, vehicles: DataFrame, observed_from: datetime.date | None = None
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of claim-free vehicles by variant and age.

    Only vehicles observed from age 0 are included, since a left-truncated history may be missing
    its first claim.
    """
    cohort = _get_observed_warranties(vehicles, claims, observed_from).filter(
        "entry_age = 0"
    )
    claim_months = claims.select("vehicle_id", month_start("claim_date").alias("month"))
    exits = (
        _with_claim_ages(cohort, claim_months.dropna().distinct())
        .groupBy("vehicle_id", "model_variant", "seen_age")
        .agg(F.min("age").alias("first_age"))
        .groupBy("model_variant", coalesce("first_age", "seen_age").alias("age_months"))
        .agg(count("*").alias("exits"), count("first_age").alias("first_claims"))
    )
    by_age = Window.partitionBy("model_variant").orderBy("age_months")
    by_age_desc = Window.partitionBy("model_variant").orderBy(desc("age_months"))
    return exits.withColumn("at_risk", F.sum("exits").over(by_age_desc)).select(
        "model_variant",
        "age_months",
        "at_risk",
        "first_claims",
        (col("exits") - col("first_claims")).alias("censored"),
        product(1 - col("first_claims") / col("at_risk"))
        .over(by_age)
        .alias("survival"),
    )


def estimate_reserve(
    claims: DataFrame, vehicles: DataFrame, observed_from: datetime.date | None = None
) -> DataFrame:
    """Estimate the remaining cost of each variant's open warranties.

    Each remaining vehicle-month is priced at the variant's mean historical cost at that age. Ages
    with no observed vehicles fall back to the variant's mean over all ages.
    """
    warranties = _get_observed_warranties(vehicles, claims, observed_from)
    by_cohort = warranties.groupBy("model_variant", "entry_age", "seen_age", "last_age")
    cohorts = materialize(by_cohort.agg(count("*").alias("n")))
    exposure = cohorts.groupBy("model_variant").agg(
        expr("sum(IF(last_age > seen_age, n, 0)) AS open_warranties"),
        expr("sum(n * (seen_age - entry_age + 1)) AS observed_months"),
        expr("sum(n * (last_age - seen_age)) AS remaining_months"),
    )
    cost_estimates = _estimate_cost_for_observed_ages(
        cohorts, _cost_by_age(claims, warranties)
    )
    return exposure.join(cost_estimates, "model_variant").selectExpr(
        "model_variant",
        "open_warranties",
        "observed_months",
        "observed_cost",
        "remaining_months",
        "priced_cost + unpriced_months * observed_cost / observed_months AS reserve",
    )


def _cost_by_age(claims: DataFrame, warranties: DataFrame) -> DataFrame:
    """Sum costs per vehicle and observed age, deduplicating claims to their highest amount."""
    vehicle_months = (
        claims.dropna(subset=["vehicle_id", "claim_date"])
        .groupBy("claim_id", "vehicle_id", "claim_date")
        .agg(F.max(finite_or_null(COST)).alias(COST))
        .withColumn("month", month_start("claim_date"))
        .groupBy("vehicle_id", "month")
        .agg(finite_sum(COST).alias("cost"))
    )
    observed_costs = _with_claim_ages(warranties, vehicle_months).filter(
        "age IS NOT NULL"
    )
    return observed_costs.select("model_variant", "age", "cost")


def _estimate_cost_for_observed_ages(cohorts: DataFrame, costs: DataFrame) -> DataFrame:
    """Scale the cost at each age by the ratio of remaining to observed exposure.

    Both vehicle counts are running sums of deltas at the ages where a cohort enters or exits.
    """
    deltas = "entry_age, n, 0L, seen_age + 1, -n, n, last_age + 1, 0L, -n"
    stack_expr = f"stack(3, {deltas}) AS (age, seen, to_come)"
    by_age = Window.partitionBy("model_variant").orderBy("age")
    observed = F.sum("seen").over(by_age)
    remaining = F.sum("to_come").over(by_age)
    unpriced = when(observed == 0, remaining * (lead("age").over(by_age) - col("age")))
    return (
        cohorts.selectExpr("model_variant", stack_expr)
        .unionByName(costs, allowMissingColumns=True)
        .groupBy("model_variant", "age")
        .agg(*(F.sum(name).alias(name) for name in ("seen", "to_come", "cost")))
        .withColumns(
            {
                "expected": col("cost") * try_divide(remaining, observed),
                "unpriced": unpriced,
            }
        )
        .groupBy("model_variant")
        .agg(
            finite_sum("cost").alias("observed_cost"),
            finite_sum("expected").alias("priced_cost"),
            finite_sum("unpriced").alias("unpriced_months"),
        )
    )
