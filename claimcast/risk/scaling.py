"""Numeric features: impute missing values with the median, clip outliers, then standardise."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    expr,
    greatest,
    least,
    lit,
    stddev_pop,
)

from claimcast.functions.columns import named
from claimcast.functions.numbers import finite_or_null
from claimcast.operators.quantiles import column_values_at_ranks, interpolate
from claimcast.sources.tables import create_local_dataframe

CLIP_QUANTILES = (0.01, 0.99)

STATISTICS_SCHEMA = (
    "feature string, missing_rows bigint, fill_value double,"
    " lower_bound double, upper_bound double, mean double, scale double"
)


class NumericStatistics(NamedTuple):
    """Fitted statistics for one feature. They are ``None`` if all its values are missing."""

    feature: str
    missing_rows: int
    fill_value: float | None = None
    lower_bound: float | None = None
    upper_bound: float | None = None
    mean: float | None = None
    scale: float | None = None

    def clipped(self) -> Column:
        """Return the imputed feature, clipped to its bounds."""
        imputed = coalesce(
            finite_or_null(named(self.feature).cast("double")), lit(self.fill_value)
        )
        return least(greatest(imputed, lit(self.lower_bound)), lit(self.upper_bound))

    def scaled(self) -> Column:
        """Return the standardised model input, or null if the feature has no statistics."""
        if self.fill_value is None:
            return lit(None).cast("double")
        return (self.clipped() - self.mean) / self.scale


def fit_statistics(
    df: DataFrame,
    features: Sequence[str],
    clip_quantiles: tuple[float, float] = CLIP_QUANTILES,
) -> list[NumericStatistics]:
    """Compute exact statistics for all ``features`` together, in three scans."""
    partial_stats = {
        features[index]: NumericStatistics(features[index], *values)
        for index, *values in _compute_fill_values_and_bounds(
            df, features, clip_quantiles
        ).collect()
    }
    clipped = [stats.clipped() for stats in partial_stats.values()]
    aggregates = [array(avg(value), stddev_pop(value)) for value in clipped]
    row_count, *moments = df.agg(count("*"), *aggregates).first()
    fitted = {}
    for (name, stats), (mean, stddev) in zip(
        partial_stats.items(), moments, strict=True
    ):
        if stats.lower_bound == stats.upper_bound:
            mean, stddev = stats.lower_bound, 0.0
        fitted[name] = stats._replace(mean=mean, scale=stddev or 1.0)
    return [fitted.get(name, NumericStatistics(name, row_count)) for name in features]


def statistics_to_dataframe(
    spark: SparkSession, statistics: Sequence[NumericStatistics]
) -> DataFrame:
    """Convert the statistics to a DataFrame with one row per feature."""
    return create_local_dataframe(spark, statistics, STATISTICS_SCHEMA)


def _compute_fill_values_and_bounds(
    df: DataFrame, features: Sequence[str], clip_quantiles: tuple[float, float]
) -> DataFrame:
    """Compute the median and post-imputation quantiles in one search of the non-missing values.

    Imputation inserts a run of medians into the middle of the sorted values. Ranks before that run
    are unchanged, ranks after it shift by its length, and ranks inside it map to the median.
    """
    midpoint = "present DIV 2"
    missing = "(total - present)"
    median_position = "(present - 1) / 2"
    positions = {
        name: f"{quantile}D * (total - 1)"
        for name, quantile in zip(("lower", "upper"), clip_quantiles, strict=True)
    }
    ranks = {
        f"median_{rounding}": f"{rounding}({median_position})"
        for rounding in ("floor", "ceil")
    }
    imputed = {}
    for bound, position in positions.items():
        for rounding in ("floor", "ceil"):
            name, rank = f"{bound}_{rounding}", f"{rounding}({position})"
            ranks[name] = f"least({rank}, greatest({midpoint}, {rank} - {missing}))"
            is_imputed = f"{rank} >= {midpoint} AND {rank} < {midpoint} + {missing}"
            imputed[name] = expr(f"IF({is_imputed}, fill_value, {name})")
    return (
        column_values_at_ranks(df, features, ranks)
        .withColumn(
            "fill_value", interpolate("median_floor", "median_ceil", median_position)
        )
        .withColumns(imputed)
        .select(
            "column_index",
            expr(missing),
            "fill_value",
            *(
                interpolate(f"{name}_floor", f"{name}_ceil", pos)
                for name, pos in positions.items()
            ),
        )
    )
