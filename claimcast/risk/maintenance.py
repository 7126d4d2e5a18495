"""Claim risk for every vehicle under warranty, including those with no claim history.

Periods are as long as the claim horizon and are counted back from the scoring time. A *snapshot*
holds a vehicle's point-in-time features as of a whole number of periods ago, labelled by whether it
claimed in the following period. The model trains on recent snapshots and scores period 0. Claims
are aggregated to one row per vehicle and period before the join to the vehicle master, so the
number of periods bounds the size of every group.
"""

from __future__ import annotations

import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    isnull,
    lit,
    month,
    struct,
    when,
    zeroifnull,
)

from claimcast.functions.dates import (
    HORIZON_DAYS,
    fractional_days,
    whole_days,
    within_horizon,
)
from claimcast.functions.scores import risk_sort_keys
from claimcast.operators.ordering import with_rank
from claimcast.risk.boosting import Settings
from claimcast.risk.model import RiskModel
from claimcast.risk.training import fit_model
from claimcast.sources.workspace import materialize, staged

TRAINING_PERIODS = 8
FLEET_SETTINGS = Settings(rounds=100)

_PERIOD_DAYS = HORIZON_DAYS + 1
_PERIODS_PER_YEAR = 4


class FleetRisk(NamedTuple):
    """The fitted model and the ranked vehicles."""

    model: RiskModel
    ranks: DataFrame


def rank_fleet_by_risk(
    vehicles: DataFrame,
    claims: DataFrame,
    scoring_time: datetime.datetime,
    settings: Settings = FLEET_SETTINGS,
    training_periods: int = TRAINING_PERIODS,
) -> FleetRisk:
    """Rank vehicles under warranty at ``scoring_time`` by claim probability within the horizon.

    All ``claims`` must have a vehicle and a date. The model trains on the last ``training_periods``
    that the claim records fully cover. Classes are not weighted, so scores can be interpreted as
    probabilities. Claims after ``scoring_time`` only determine the ``claimed`` outcome column.
    """
    as_of = lit(scoring_time.isoformat()).cast("timestamp_ntz")
    past_claims = claims.filter(col("claim_date") <= as_of)
    covered_periods = (
        past_claims.agg(_periods_before(F.min("claim_date"), as_of)).first()[0] or 0
    )
    periods = list(range(1, min(training_periods, covered_periods) + 1))
    future_claims = claims.filter(
        (col("claim_date") > as_of) & within_horizon(as_of, "claim_date")
    )
    outcomes = future_claims.select("vehicle_id", lit(1).alias("claimed")).distinct()

    with staged(
        vehicles.join(_build_claim_histories(past_claims, as_of), "vehicle_id", "left")
    ) as fleet:
        with staged(_build_feature_snapshots(fleet, as_of, periods)) as training_df:
            model = fit_model(
                training_df, settings, ["vehicle_id", "_period"], balanced=False
            )
        scored = model.trees.transform(
            model.preprocessor.transform(_build_feature_snapshots(fleet, as_of, [0]))
        )
        columns = "vehicle_id", "model_variant", "prior_claims", "claimed", "risk_score"
        result = (
            scored.join(outcomes, "vehicle_id", "left")
            .fillna(0, ["claimed"])
            .select(*columns)
        )
        return FleetRisk(
            model, with_rank(materialize(result), "risk_rank", risk_sort_keys())
        )


def _periods_before(timestamp: Column, as_of: Column) -> Column:
    return floor(whole_days(timestamp, as_of) / _PERIOD_DAYS)


def _build_claim_histories(past_claims: DataFrame, as_of: Column) -> DataFrame:
    """Collect each vehicle's new claim count and latest claim date for every period with claims."""
    fallback_key = when(isnull("claim_id"), col("claim_date"))
    distinct_claims = past_claims.groupBy("vehicle_id", "claim_id", fallback_key).agg(
        F.min("claim_date").alias("date")
    )
    return (
        distinct_claims.groupBy(
            "vehicle_id", _periods_before(col("date"), as_of).alias("period")
        )
        .agg(count("claim_id").alias("claims"), F.max("date").alias("last"))
        .groupBy("vehicle_id")
        .agg(collect_list(struct("period", "claims", "last")).alias("_history"))
    )


def _build_feature_snapshots(
    fleet: DataFrame, as_of: Column, periods: list[int]
) -> DataFrame:
    """Build point-in-time features for the vehicles under warranty at each period offset."""

    def count_recent_claims(lookback: str) -> Column:
        counts = f"filter(_before, own -> own.period < _period + {lookback}).claims"
        return zeroifnull(
            expr(f"aggregate({counts}, 0L, (total, claims) -> total + claims)")
        )

    snapshot_time = col("_time")
    features = {
        "days_covered": fractional_days("warranty_start_date", snapshot_time),
        "days_of_cover_left": fractional_days(snapshot_time, "warranty_end_date"),
        "month_of_year": month(snapshot_time),
        "prior_claims": count_recent_claims("double('infinity')"),
        "claims_last_year": count_recent_claims(str(_PERIODS_PER_YEAR)),
        "days_without_claim": fractional_days(
            coalesce(array_max("_before.last"), "warranty_start_date"), snapshot_time
        ),
        "label": zeroifnull(
            array_contains("_history.period", col("_period") - 1).cast("int")
        ),
    }
    return (
        fleet.withColumn("_period", explode(lit(periods).cast("array<bigint>")))
        .withColumn(
            "_time", as_of - col("_period") * expr(f"INTERVAL {_PERIOD_DAYS} DAYS")
        )
        .filter(
            snapshot_time.between(col("warranty_start_date"), col("warranty_end_date"))
        )
        .withColumn("_before", expr("filter(_history, own -> own.period >= _period)"))
        .withColumns(features)
        .drop("_history", "_before", "_time")
    )
