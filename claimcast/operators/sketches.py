"""Single-pass approximate aggregations for tables where exact results are too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    format_string,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    year,
)

from claimcast.functions.dates import month_start
from claimcast.operators.quantiles import sketch_quantiles, stack_columns

# Quantile rank error is at most 1/2000; distinct vehicle counts have a standard error of 0.8%.
QUANTILE_ACCURACY = 2000
HLL_LOG_REGISTERS = 14


def estimate_clip_bounds(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and approximate 1%, 50% and 99% quantiles of each column's finite values."""
    # Add a null per column so that every column has an output row even if the input is empty.
    null_rows = df.sparkSession.range(len(columns)).selectExpr(
        "int(id)", "double(NULL)"
    )
    stacked = stack_columns(df, columns).union(null_rows)
    sketches = sketch_quantiles(
        stacked, ["column_index"], [0.01, 0.5, 0.99], QUANTILE_ACCURACY
    )
    return sketches.orderBy("column_index").select(
        get(lit(list(columns)), "column_index").alias("column_name"),
        col("present").alias("finite_rows"),
        *(
            get("grid", index).alias(name)
            for index, name in enumerate(("p01", "p50", "p99"))
        ),
    )


def sketch_monthly_vehicles(claims: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the vehicles with claims per variant and month."""
    return (
        claims.dropna(subset=["model_variant", "vehicle_id", "claim_date"])
        .groupBy("model_variant", month_start("claim_date").alias("month"))
        .agg(
            count("*").alias("claim_rows"),
            hll_sketch_agg("vehicle_id", HLL_LOG_REGISTERS).alias("vehicle_sketch"),
        )
    )


def estimate_yearly_vehicles(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct vehicles per variant, by year and overall."""
    periods = array(format_string("%04d", year("month")), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("model_variant", "period")
        .agg(
            F.sum("claim_rows").alias("claim_rows"),
            hll_sketch_estimate(hll_union_agg("vehicle_sketch")).alias(
                "approx_vehicles"
            ),
        )
        .withColumn("claims_per_vehicle", expr("claim_rows / approx_vehicles"))
    )
