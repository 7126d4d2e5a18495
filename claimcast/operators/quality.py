"""Data quality checks on merged claims: completeness, duplicates, date order and cost outliers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from claimcast.functions.columns import explode_pairs
from claimcast.functions.dates import fractional_days
from claimcast.functions.numbers import finite_or_null, finite_sum, percent
from claimcast.operators.lookups import join_lookup
from claimcast.operators.quantiles import exact_quantiles
from claimcast.sources.schemas import COST, MEASURE_COLUMNS
from claimcast.sources.tables import ROW_ID, with_row_ids
from claimcast.sources.workspace import materialize

IQR_MULTIPLIER = 1.5

# Maps each rule to (earlier date, later date). It is violated if the first is after the second.
DATE_RULES = {
    "built_after_sale": ("manufacture_date", "sale_date"),
    "sold_after_warranty_start": ("sale_date", "warranty_start_date"),
    "claim_before_warranty_start": ("warranty_start_date", "claim_date"),
    "failure_after_claim": ("failure_date", "claim_date"),
}
_DATE_VIOLATION_PREDICATE = " OR ".join(
    f"{earlier} > {later}" for earlier, later in DATE_RULES.values()
)

AUDIT_CHECKS = (
    "missing_vehicle",
    "missing_date",
    "missing_variant",
    "missing_cost",
    "repeated_row",
    "date_order",
    "cost_outlier",
)


@dataclass(frozen=True)
class CostFences:
    """Tukey's fences for claim cost outliers. Unbounded if there are no finite costs."""

    lower: float = float("-inf")
    upper: float = float("inf")

    @classmethod
    def fit(cls, claims: DataFrame) -> CostFences:
        """Compute the fences from the exact quartiles of all finite costs."""
        quartiles = exact_quantiles(claims, [], COST, {"q1": 0.25, "q3": 0.75}).first()
        if quartiles is None:
            return cls()
        margin = IQR_MULTIPLIER * (quartiles.q3 - quartiles.q1)
        return cls(quartiles.q1 - margin, quartiles.q3 + margin)

    def is_outlier(self) -> Column:
        """Return whether the cost is finite and strictly outside the fences.

        The comparisons support predicate pushdown to the file scan.
        """
        cost = col(COST)
        return ((cost < self.lower) | (cost > self.upper)) & isnotnull(
            finite_or_null(cost)
        )

    def side(self) -> Column:
        """Classify an outlier as 'low' or 'high'."""
        return when(col(COST) < self.lower, "low").otherwise("high")

    def crossed(self) -> Column:
        """Return the value of the fence that an outlier falls outside."""
        return when(col(COST) < self.lower, self.lower).otherwise(self.upper)


def flag_cost_outliers(claims: DataFrame) -> DataFrame:
    """Return the distinct claims whose cost is outside the fences."""
    fences = CostFences.fit(claims)
    outliers = claims.filter(fences.is_outlier()).select("claim_id", COST).distinct()
    return outliers.withColumns(
        {
            "side": fences.side(),
            "lower_fence": lit(fences.lower),
            "upper_fence": lit(fences.upper),
        }
    )


def measure_completeness(claims: DataFrame) -> DataFrame:
    """Count missing values per column, treating NaN and infinity in measures as missing."""
    non_null_counts = [
        count(finite_or_null(name) if name in MEASURE_COLUMNS else name).alias(name)
        for name in claims.columns
    ]
    return (
        claims.agg(count("*").alias("total_rows"), *non_null_counts)
        .unpivot("total_rows", claims.columns, "column_name", "present_rows")
        .select(
            "column_name",
            "total_rows",
            expr("total_rows - present_rows AS missing_rows"),
            percent("present_rows", "total_rows").alias("complete_pct"),
        )
    )


def find_duplicate_filings(claims: DataFrame) -> DataFrame:
    """Find repairs filed under multiple claim ids, and sum the cost of all but the first filing."""
    repair_keys = ["vehicle_id", "component_id", "failure_date"]
    filings = claims.dropna(subset=repair_keys).select(*repair_keys, "claim_id", COST)
    duplicate_groups = materialize(
        filings.groupBy(*repair_keys)
        .agg(
            count_distinct("claim_id").alias("claim_count"),
            F.min("claim_id").alias("first_claim_id"),
        )
        .filter("claim_count > 1")
    )
    extra_filings = join_lookup(
        filings, duplicate_groups, repair_keys, "inner", "claim_id"
    ).filter("claim_id > first_claim_id")
    return (
        extra_filings.distinct()
        .groupBy(*duplicate_groups.columns)
        .agg(finite_sum(COST).alias("extra_cost"))
    )


def find_date_violations(claims: DataFrame) -> DataFrame:
    """Return one row per distinct claim and violated date rule."""
    days_by_rule = {
        rule: fractional_days(*reversed(dates)) for rule, dates in DATE_RULES.items()
    }
    return (
        claims.filter(_DATE_VIOLATION_PREDICATE)
        .select("claim_id", explode_pairs(days_by_rule, "rule_name", "days_off"))
        .filter("days_off > 0")
        .distinct()
    )


def with_audit_reasons(claims: DataFrame) -> DataFrame:
    """Add a ``reasons`` array listing the ``AUDIT_CHECKS`` that each row fails.

    One row per claim id passes the duplicate check.
    """
    failure_conditions = {
        "missing_vehicle": isnull("vehicle_id"),
        "missing_date": isnull("claim_date"),
        "missing_variant": isnull("model_variant"),
        "missing_cost": isnull(finite_or_null(COST)),
        "repeated_row": col(ROW_ID) != col("_passing_copy"),
        "date_order": expr(_DATE_VIOLATION_PREDICATE),
        "cost_outlier": CostFences.fit(claims).is_outlier(),
    }
    reasons = array_compact(
        array(*(when(failure_conditions[name], name) for name in AUDIT_CHECKS))
    )
    # Detect duplicates from the id column alone to avoid shuffling the other columns.
    df = with_row_ids(claims)
    id_counts = df.groupBy("claim_id").agg(
        count("*").alias("n"), F.max(ROW_ID).alias("_passing_copy")
    )
    joined_df = join_lookup(
        df, materialize(id_counts.filter("n > 1").drop("n")), ["claim_id"]
    )
    return joined_df.withColumn("reasons", reasons).drop(ROW_ID, "_passing_copy")


def summarise_audit(audited_df: DataFrame) -> DataFrame:
    """Count the rows that fail each check, and under 'any' those that fail at least one."""
    failure_conditions = {
        name: array_contains("reasons", name) for name in AUDIT_CHECKS
    }
    failure_conditions["any"] = size("reasons") > 0
    counts = [
        count_if(condition).alias(name)
        for name, condition in failure_conditions.items()
    ]
    return (
        audited_df.agg(count("*").alias("all_rows"), *counts)
        .unpivot("all_rows", list(failure_conditions), "check_name", "failed_rows")
        .select(
            "check_name",
            "failed_rows",
            percent("failed_rows", "all_rows").alias("failed_pct"),
        )
    )
