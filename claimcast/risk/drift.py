"""Feature drift between new claims and a model's training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    log,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from claimcast.functions.numbers import percent
from claimcast.operators.features import FeatureRoles
from claimcast.operators.ordering import with_rank_in_array
from claimcast.operators.quantiles import stack_columns, values_at_ranks

NUMERIC_BINS = 10

# Added to every bin count to keep the PSI finite when a bin is empty in one dataset.
SMOOTHING_PSEUDOCOUNT = 0.5

# Conventional thresholds for the population stability index (PSI).
WATCH_FROM, SHIFTED_FROM = 0.1, 0.25


def measure_drift(
    baseline_df: DataFrame, current_df: DataFrame, roles: FeatureRoles
) -> DataFrame:
    """Compute each feature's population stability index (PSI); null if either dataset is empty.

    Numeric features are binned by baseline deciles and categorical features by level, with a
    separate bin for missing values. Sampling noise alone produces a nonzero PSI, which grows with
    more bins and fewer rows. ``chance_psi`` is the expected PSI under no drift plus two standard
    deviations, and the verdict is based only on the PSI in excess of it.
    """
    combined_df = baseline_df.select(
        *roles.columns, lit(False).alias("is_fresh")
    ).union(current_df.select(*roles.columns, lit(True)))
    numeric_bins = _bin_by_decile(
        combined_df, roles.numeric, _compute_decile_edges(baseline_df, roles.numeric)
    )
    levels = array(*(col(name).cast("string") for name in roles.categorical))
    categorical_bins = combined_df.select(
        "is_fresh", posexplode(levels).alias("column_index", "group")
    )
    bin_counts = _count_by_bin(numeric_bins, roles.numeric).union(
        _count_by_bin(categorical_bins, roles.categorical)
    )
    # With proportions p = a / sum(a) and q = b / sum(b), PSI = sum((q - p) * log(q / p)) equals the
    # mean of log(b / a) under q minus its mean under p. This avoids joining the totals back.
    baseline_count = col("old") + SMOOTHING_PSEUDOCOUNT
    current_count = col("new") + SMOOTHING_PSEUDOCOUNT
    log_ratio = log(current_count / baseline_count)
    psi = F.sum(current_count * log_ratio) / F.sum(current_count) - F.sum(
        baseline_count * log_ratio
    ) / F.sum(baseline_count)

    def compute_missing_pct(count_column: str) -> Column:
        return percent(
            F.sum(when(isnull("group"), col(count_column)).otherwise(0)),
            F.sum(count_column),
        )

    # Under no drift, the PSI is distributed as (1/n + 1/m) times a chi-square variable with
    # (bins - 1) degrees of freedom.
    degrees_of_freedom = count("*") - 1
    scale_factor = try_divide(lit(1), F.sum("old")) + try_divide(lit(1), F.sum("new"))
    excess_psi = col("psi") - col("chance_psi")
    verdict = when(excess_psi >= SHIFTED_FROM, "shifted").when(
        excess_psi >= WATCH_FROM, "watch"
    )
    return (
        bin_counts.groupBy("feature")
        .agg(
            count("*").alias("groups"),
            compute_missing_pct("old").alias("history_missing_pct"),
            compute_missing_pct("new").alias("fresh_missing_pct"),
            when((F.sum("old") > 0) & (F.sum("new") > 0), psi).alias("psi"),
            (
                scale_factor * (degrees_of_freedom + 2 * sqrt(2 * degrees_of_freedom))
            ).alias("chance_psi"),
        )
        .withColumn("verdict", verdict.when(excess_psi < WATCH_FROM, "stable"))
    )


def _compute_decile_edges(baseline_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of ascending decile ``edges`` per column that has at least one value."""
    ranks = {
        f"edge_{decile}": f"{decile} * (present - 1) DIV {NUMERIC_BINS}"
        for decile in range(1, NUMERIC_BINS)
    }
    quantiles_df = values_at_ranks(
        stack_columns(baseline_df, columns), ["column_index"], ranks
    )
    return quantiles_df.select("column_index", array(*ranks).alias("edges"))


def _bin_by_decile(
    df: DataFrame, columns: Sequence[str], bin_edges: DataFrame
) -> DataFrame:
    stacked_df = stack_columns(df, columns, keep=["is_fresh"])
    stacked_df = stacked_df.join(broadcast(bin_edges), "column_index", "left")
    binned_df = with_rank_in_array(
        stacked_df, "value", "edges", NUMERIC_BINS - 1, "decile"
    )
    return binned_df.withColumn("group", when(isnotnull("value"), col("decile")))


def _count_by_bin(binned_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count baseline (``old``) and current (``new``) values per ``feature`` and bin (``group``)."""
    feature = get(lit(list(columns)), "column_index").alias("feature")
    return (
        binned_df.groupBy("column_index", "group")
        .agg(count_if(~col("is_fresh")).alias("old"), count_if("is_fresh").alias("new"))
        .select(feature, col("group").cast("string"), "old", "new")
    )
