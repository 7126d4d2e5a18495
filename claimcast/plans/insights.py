"""Exploratory analysis jobs that break down claim volume and cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimcast.operators import insights, sketches
from claimcast.sources.sinks import write_table
from claimcast.sources.tables import read_table
from claimcast.sources.workspace import resolve_output_folder


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise dataset size, claims per vehicle, repeat-claim rate and cost outlier rate."""
    return insights.compute_overview(read_table(spark, data_dir, "claims"))


def claims_per_vehicle_by_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank model variants by claims per vehicle, counting only vehicles with claims."""
    return insights.rank_variants_by_claim_rate(read_table(spark, data_dir, "claims"))


def claims_by_subsystem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank subsystems by claim volume and report their total cost."""
    return insights.rank_subsystems_by_volume(read_table(spark, data_dir, "claims"))


def claim_share_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of claims by season."""
    return insights.compute_season_shares(read_table(spark, data_dir, "claims"))


def claims_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by claim volume and report the city with the most claims in each."""
    return insights.rank_zones_by_volume(read_table(spark, data_dir, "claims"))


def variant_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each variant's five most frequent root causes and their lift over the fleet baseline."""
    return insights.find_root_causes(read_table(spark, data_dir, "claims"))


def dealer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dealers by claim volume, repair time, cost and repeat-claim rate."""
    claims = read_table(spark, data_dir, "claims", row_ids=True)
    return insights.score_dealers(claims, read_table(spark, data_dir, "dealers"))


def zone_service_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's monthly repair load with its dealer capacity."""
    claims = read_table(spark, data_dir, "claims")
    return insights.compute_service_load(claims, read_table(spark, data_dir, "dealers"))


def component_early_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how often each component fails before reaching its expected life."""
    claims = read_table(spark, data_dir, "claims")
    return insights.summarise_early_failures(
        claims, read_table(spark, data_dir, "components")
    )


def dashboard_cost_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Precompute a cube of claim counts, vehicle counts and cost by variant, zone and month."""
    cube = insights.build_cost_cube(read_table(spark, data_dir, "claims"))
    return write_table(cube, f"{resolve_output_folder(spark, output_dir)}/cost_rollup")


def approx_distinct_vehicles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a HyperLogLog sketch per variant and month, and estimate yearly distinct vehicles."""
    monthly_sketches = sketches.sketch_monthly_vehicles(
        read_table(spark, data_dir, "claims")
    )
    saved_sketches = write_table(
        monthly_sketches, f"{resolve_output_folder(spark, output_dir)}/vehicle_sketches"
    )
    return sketches.estimate_yearly_vehicles(saved_sketches)
