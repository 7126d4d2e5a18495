"""Forecasts of next quarter's claim counts per zone and component, for spare parts planning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    floor,
    greatest,
    lit,
    posexplode,
    sqrt,
    when,
)

from claimcast.functions.dates import (
    MONTHS_PER_YEAR,
    month_start,
    calendar_months_between,
)
from claimcast.sources.workspace import materialize

DEMAND_KEYS = ("zone", "component_id")
DEMAND_MONTHS = 3
MONTHLY_DISCOUNT = 0.5 ** (1 / MONTHS_PER_YEAR)

# Pseudo-count of claims that shrinks each month's seasonal factor towards 1.
SEASON_PRIOR_CLAIMS = 5

ONE_SIDED_Z_95 = 1.6449


def forecast_demand(claims: DataFrame, steps: int = DEMAND_MONTHS) -> DataFrame:
    """Forecast claim counts, with a 95% upper bound, for the months after the latest claim.

    The forecast for each zone and component is its exponentially weighted mean count times a
    monthly seasonal factor, which is shrunk towards 1 when there are few claims. The closed-form
    sum of the weights accounts for empty months, so the many sparse series need no gap filling.
    """
    months = col("months")
    total = col("total")
    step_index = col("place")
    mean = total / months
    level = col("discounted") * (1 - MONTHLY_DISCOUNT) / (1 - MONTHLY_DISCOUNT**months)
    baseline_count = mean * floor((months + step_index) / MONTHS_PER_YEAR)
    seasonal_factor = (col("seen") + SEASON_PRIOR_CLAIMS) / (
        baseline_count + SEASON_PRIOR_CLAIMS
    )
    variance_to_mean = greatest(col("squares") / total - mean, lit(1))
    return (
        _aggregate_demand_history(claims, steps)
        .select("*", posexplode("in_same_month").alias("place", "seen"))
        .select(
            *DEMAND_KEYS,
            add_months("latest", step_index + 1).alias("month"),
            "last_12m_claims",
            (level * seasonal_factor).alias("forecast_claims"),
            _upper_bound(level * seasonal_factor, variance_to_mean).alias("upper_95"),
        )
    )


def _aggregate_demand_history(claims: DataFrame, steps: int) -> DataFrame:
    """Aggregate the claim history to one row per zone and component.

    ``in_same_month`` holds the historical claim count for each forecast step's month of the year.
    """
    monthly_counts = materialize(
        claims.dropna(subset=[*DEMAND_KEYS, "claim_date"])
        .select("claim_id", *DEMAND_KEYS, month_start("claim_date").alias("month"))
        .distinct()
        .groupBy(*DEMAND_KEYS, "month")
        .count()
    )
    count = col("count")
    age = calendar_months_between("month", "latest")

    def count_claims_if(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    in_same_month = [
        count_claims_if((age + n + 1) % MONTHS_PER_YEAR == 0) for n in range(steps)
    ]
    return (
        monthly_counts.withColumn("latest", monthly_counts.agg(F.max("month")).scalar())
        .groupBy(*DEMAND_KEYS, "latest")
        .agg(
            (F.max(age) + 1).alias("months"),
            F.sum(count).alias("total"),
            F.sum(count**2).alias("squares"),
            F.sum(count * MONTHLY_DISCOUNT**age).alias("discounted"),
            count_claims_if(age < MONTHS_PER_YEAR).alias("last_12m_claims"),
            array(*in_same_month).alias("in_same_month"),
        )
    )


def _upper_bound(expected: Column, variance_to_mean: Column) -> Column:
    """Return the 95% upper bound of an overdispersed Poisson count.

    Uses a normal approximation with a Cornish-Fisher skewness correction.
    """
    skew_term = (ONE_SIDED_Z_95**2 - 1) / 6 * variance_to_mean
    return expected + ONE_SIDED_Z_95 * sqrt(variance_to_mean * expected) + skew_term
