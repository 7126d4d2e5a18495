"""Aggregate claim metrics by variant, subsystem, season, zone, dealer and component."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    grouping_id,
    isnotnull,
    isnull,
    lower,
    negative,
    row_number,
    trim,
    try_divide,
    when,
)

from claimcast.functions.dates import month_start
from claimcast.functions.numbers import finite_or_null, finite_sum, percent
from claimcast.operators.features import SEASON_ENCODING
from claimcast.operators.history import label_claims
from claimcast.operators.lookups import join_lookup
from claimcast.operators.ordering import OrderedGroups, group_total, position, with_rank
from claimcast.operators.quality import CostFences
from claimcast.operators.quantiles import exact_quantiles
from claimcast.sources.schemas import COST
from claimcast.sources.workspace import materialize

# Values dealers enter to flag a repeat claim, matched after trimming and lowercasing.
REPEAT_FLAG_SPELLINGS = ("y", "yes", "1", "true")
TOP_CAUSES = 5


def _count_claim_rows() -> Column:
    return count("*").alias("claim_rows")


def _count_distinct_vehicles() -> Column:
    return count_distinct("vehicle_id").alias("vehicles")


def compute_overview(claims: DataFrame) -> DataFrame:
    """Return a single row of baseline claim metrics."""
    is_repeat = lower(trim("repeat_claim_flag")).isin(*REPEAT_FLAG_SPELLINGS)
    outlier_count = count_if(CostFences.fit(claims).is_outlier())
    return claims.agg(
        _count_claim_rows(),
        _count_distinct_vehicles(),
        try_divide(count("*"), count_distinct("vehicle_id")).alias(
            "claims_per_vehicle"
        ),
        percent(count_if(is_repeat), count("*")).alias("repeat_rate_pct"),
        percent(outlier_count, count(finite_or_null(COST))).alias("outlier_pct"),
        F.min("claim_date").alias("first_claim"),
        F.max("claim_date").alias("last_claim"),
    )


def rank_variants_by_claim_rate(claims: DataFrame) -> DataFrame:
    """Rank variants by claims per vehicle, counting only vehicles with a claim."""
    variants = (
        claims.dropna(subset=["model_variant", "vehicle_id"])
        .groupBy("model_variant")
        .agg(_count_claim_rows(), _count_distinct_vehicles())
        .withColumn("claims_per_vehicle", expr("claim_rows / vehicles"))
    )
    sort_keys = [negative("claims_per_vehicle"), "model_variant"]
    ranked_df = with_rank(materialize(variants), "intensity_rank", sort_keys)
    return ranked_df.withColumn("intensity_rank", expr("int(intensity_rank)"))


def _with_share_and_rank(group_counts: DataFrame, key: str) -> DataFrame:
    """Add rank and share by ``claim_rows``. The null group counts in the total but is dropped."""
    sort_keys = [isnull(key), negative("claim_rows"), key]
    ordered_groups = OrderedGroups.of(materialize(group_counts), [], sort_keys)
    return (
        ordered_groups.with_columns(
            volume_rank=position(), all_rows=group_total("claim_rows")
        )
        .rows()
        .filter(isnotnull(key))
        .withColumn("share_pct", percent("claim_rows", "all_rows"))
        .withColumn("volume_rank", expr("int(volume_rank)"))
    )


def rank_subsystems_by_volume(claims: DataFrame) -> DataFrame:
    """Rank subsystems by claim volume and include their total cost."""
    subsystems = claims.groupBy("subsystem").agg(
        _count_claim_rows(), finite_sum(COST).alias("total_cost")
    )
    return _with_share_and_rank(subsystems, "subsystem").select(
        "subsystem", "claim_rows", "share_pct", "total_cost", "volume_rank"
    )


def rank_zones_by_volume(claims: DataFrame) -> DataFrame:
    """Rank zones by claim volume and include the city with the most claims in each."""
    zones = claims.groupBy("zone").agg(_count_claim_rows(), _count_distinct_vehicles())
    top_cities = (
        claims.dropna(subset=["zone", "city"])
        .groupBy("zone", "city")
        .agg(_count_claim_rows())
        .groupBy("zone")
        .agg(expr("min_by(city, struct(-claim_rows, city)) AS top_city"))
    )
    return (
        _with_share_and_rank(zones, "zone")
        .join(top_cities, "zone", "left")
        .select(
            "zone", "claim_rows", "vehicles", "share_pct", "volume_rank", "top_city"
        )
    )


def compute_season_shares(claims: DataFrame) -> DataFrame:
    """Return claim count and share per season. Untrimmed, unknown and null values are 'other'."""
    lowercase_season = lower("season")
    season = when(lowercase_season.isin(*SEASON_ENCODING), lowercase_season).otherwise(
        "other"
    )
    season_names = [*SEASON_ENCODING, "other"]
    counts = [count_if(season == name).alias(name) for name in season_names]
    return (
        claims.agg(count("*").alias("all_rows"), *counts)
        .unpivot("all_rows", season_names, "season", "claim_rows")
        .select(
            "season", "claim_rows", percent("claim_rows", "all_rows").alias("share_pct")
        )
    )


def find_root_causes(claims: DataFrame, top_n: int = TOP_CAUSES) -> DataFrame:
    """Return each variant's most frequent (component, failure mode) pairs and lift vs the fleet."""
    cause_keys = ["component_id", "failure_mode"]
    counts = materialize(
        claims.dropna(subset=["model_variant", *cause_keys])
        .select("claim_id", "model_variant", *cause_keys, COST)
        .distinct()
        .groupBy("model_variant", *cause_keys)
        .agg(count("*").alias("claim_count"), finite_sum(COST).alias("total_cost"))
    )
    claim_count = F.sum("claim_count")
    rank_window = Window.partitionBy("model_variant").orderBy(
        desc("claim_count"), *cause_keys
    )
    fleet_share = col("cause_claims") / counts.agg(claim_count).scalar()
    return (
        counts.withColumn("cause_rank", row_number().over(rank_window))
        .filter(col("cause_rank") <= top_n)
        .join(
            counts.groupBy("model_variant").agg(claim_count.alias("kept")),
            "model_variant",
        )
        .join(
            counts.groupBy(*cause_keys).agg(claim_count.alias("cause_claims")),
            cause_keys,
        )
        .select(
            "model_variant",
            "cause_rank",
            *cause_keys,
            "claim_count",
            "total_cost",
            percent("claim_count", "kept").alias("share_pct"),
            (expr("claim_count / kept") / fleet_share).alias("lift"),
        )
    )


def score_dealers(claims: DataFrame, dealers: DataFrame) -> DataFrame:
    """Compute claim volume, repair time, cost and follow-up claims for each row of ``dealers``."""
    fact_columns = ["dealer_id", "repair_duration_days", COST]
    labelled_df = label_claims(claims, keep=fact_columns)
    repairs = materialize(
        labelled_df.filter("dealer_id IS NOT NULL").select(*fact_columns, "label")
    )
    totals = repairs.groupBy("dealer_id").agg(
        count("*").alias("claim_count"),
        avg(finite_or_null(COST)).alias("mean_cost"),
        F.sum("label").alias("comebacks"),
    )
    medians = exact_quantiles(
        repairs, ["dealer_id"], "repair_duration_days", {"median_repair_days": 0.5}
    )
    return (
        dealers.join(totals, "dealer_id", "left")
        .join(medians, "dealer_id", "left")
        .fillna(0, ["claim_count", "comebacks"])
        .select(
            "dealer_id",
            "dealer_name",
            "claim_count",
            "median_repair_days",
            "mean_cost",
            "comebacks",
            percent("comebacks", "claim_count").alias("comeback_pct"),
        )
    )


def compute_service_load(claims: DataFrame, dealers: DataFrame) -> DataFrame:
    """Compare each zone's monthly repairs with the capacity of the dealers that handled them."""
    dealer_totals = (
        claims.dropna(subset=["zone", "claim_date"])
        .withColumn("month", month_start("claim_date"))
        .select("claim_id", "zone", "month", "dealer_id", "repair_duration_days")
        .distinct()
        .groupBy("zone", "month", "dealer_id")
        .agg(
            count("*").alias("claims"), finite_sum("repair_duration_days").alias("days")
        )
    )
    return (
        dealer_totals.join(dealers, "dealer_id", "left")
        .groupBy("zone", "month")
        .agg(
            F.sum("claims").alias("claim_count"),
            F.sum("days").alias("repair_days"),
            count("dealer_id").alias("active_dealers"),
            finite_sum("service_capacity_score").alias("capacity"),
        )
        .withColumn(
            "claims_per_capacity",
            expr("IF(capacity > 0, claim_count / capacity, NULL)"),
        )
    )


def summarise_early_failures(claims: DataFrame, components: DataFrame) -> DataFrame:
    """Compare odometer readings at failure with expected life for each row of ``components``."""
    odometer_column = "odometer_at_failure_km"
    readings = materialize(
        claims.filter((finite_or_null(odometer_column) > 0) & isnotnull("component_id"))
        .select("claim_id", "component_id", odometer_column)
        .distinct()
        .drop("claim_id")
    )
    is_early = col(odometer_column) < finite_or_null("expected_life_km")
    counts = (
        join_lookup(readings, components, ["component_id"], "inner")
        .groupBy("component_id")
        .agg(
            count("*").alias("failures"),
            percent(count_if(is_early), count(is_early)).alias("early_pct"),
        )
    )
    quantiles = exact_quantiles(
        readings, ["component_id"], odometer_column, {"p10_km": 0.1, "median_km": 0.5}
    )
    return (
        components.join(counts, "component_id", "left")
        .join(quantiles, "component_id", "left")
        .fillna(0, ["failures"])
        .select(
            "component_id",
            "component_name",
            "failures",
            "p10_km",
            "median_km",
            "early_pct",
        )
    )


def build_cost_cube(claims: DataFrame) -> DataFrame:
    """Build a cube of row count, vehicle count and total cost over variant, zone and month."""
    dimensions = ["model_variant", "zone", "month"]
    return (
        claims.withColumn("month", month_start("claim_date"))
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            _count_claim_rows(),
            _count_distinct_vehicles(),
            finite_sum(COST).alias("total_cost"),
        )
        .select("rolled_up", *dimensions, "claim_rows", "vehicles", "total_cost")
    )
