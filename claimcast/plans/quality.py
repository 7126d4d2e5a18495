"""Data quality jobs on the raw sheet, the change feed and the merged claim table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from claimcast.operators import quality
from claimcast.operators.changes import find_unmatched_keys
from claimcast.operators.sheet import count_cell_outcomes, find_key_conflicts
from claimcast.sources.schemas import CLAIMS
from claimcast.sources.sinks import write_table
from claimcast.sources.tables import read_masters, read_sheet, read_table
from claimcast.sources.workspace import resolve_output_folder


def data_quality_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write claim rows with failure reasons, partitioned by outcome, and return failure counts."""
    claims = read_table(spark, data_dir, "claims", required=CLAIMS.names, row_ids=True)
    outcome = expr("IF(size(reasons) = 0, 'passed', 'failed')")
    audited = quality.with_audit_reasons(claims).withColumn("outcome", outcome)
    audit_table = write_table(
        audited, f"{resolve_output_folder(spark, output_dir)}/audit", ["outcome"]
    )
    return quality.summarise_audit(audit_table)


def coercion_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that become null when cast, per date and measure column of the sheet."""
    return count_cell_outcomes(read_sheet(spark, data_dir))


def claim_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sheet's duplicate claim IDs, distinguishing exact duplicates from conflicts."""
    return find_key_conflicts(read_sheet(spark, data_dir, ["claim_id"], row_ids=True))


def unmatched_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed's vehicle, component and dealer keys missing from the master tables."""
    feed = read_table(spark, data_dir, "claim_feed")
    return find_unmatched_keys(feed, read_masters(spark, data_dir))


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of each column in the claim table."""
    return quality.measure_completeness(read_table(spark, data_dir, "claims"))


def duplicate_claim_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repairs filed under multiple claim IDs and sum the cost of the duplicates."""
    return quality.find_duplicate_filings(read_table(spark, data_dir, "claims"))


def date_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List claims that violate date ordering rules, with the difference in days."""
    return quality.find_date_violations(read_table(spark, data_dir, "claims"))


def cost_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag claims whose cost is more than 1.5 * IQR below Q1 or above Q3."""
    return quality.flag_cost_outliers(read_table(spark, data_dir, "claims"))
