"""Exact quantiles without collecting a group's values in a single task.

Spark's ``percentile`` keeps every distinct value of a group in one aggregation buffer. Here, a
first pass sketches each group to estimate lower and upper bounds for the target ranks. A second
pass retains only the values within those bounds, about 0.5% per rank, and aggregates the rest into
one count per gap before the shuffle. Cumulative counts then locate the exact value at each rank.

Ungrouped columns need no sketch: a histogram of the values' leading bits gives exact bounds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    count,
    expr,
    lit,
    posexplode,
    posexplode_outer,
    spark_partition_id,
)

from claimcast.functions.columns import named
from claimcast.functions.numbers import finite_or_null
from claimcast.operators.lookups import join_lookup
from claimcast.operators.ordering import OrderedGroups, running_sum
from claimcast.operators.value_counts import count_cells
from claimcast.sources.workspace import materialize

# The sketch error is at most one grid step; the bounds extend two steps on either side.
SKETCH_STEPS = 1000
BRACKET_STEPS = 2
SKETCH_BUCKETS = 256

# A double's sign, exponent and top seven mantissa bits, giving a relative bin width under 1%.
LEADING_BITS = 19


def sketch_quantiles(
    df: DataFrame, by: Sequence[str], probabilities: Iterable[float], accuracy: int
) -> DataFrame:
    """Estimate the quantiles of ``value`` for each group.

    Returns the row count (``total``), non-null count (``present``) and quantiles (``grid``). The
    relative rank error is at most 1/accuracy. Uses tree aggregation: partition sketches are merged
    into buckets, each bucket is summarised by evenly spaced quantiles, and those are then combined.
    """

    def to_sql_array(numbers: Iterable[float]) -> str:
        return f"from_json('{list(numbers)}', 'array<double>')"

    midpoints_sql = to_sql_array((step + 0.5) / accuracy for step in range(accuracy))
    buckets = df.withColumn("lane", spark_partition_id() % SKETCH_BUCKETS).groupBy(
        *by, "lane"
    )
    sketches = buckets.agg(
        count("*").alias("total"),
        count("value").alias("present"),
        expr(f"percentile_approx(value, {midpoints_sql}, {2 * accuracy}) AS points"),
    )
    count_exprs = (
        f"sum(IF(place > 0, 0, {name})) AS {name}" for name in ("total", "present")
    )
    return (
        sketches.select(
            *by, "total", "present", posexplode_outer("points").alias("place", "at")
        )
        .groupBy(*by)
        .agg(
            *map(expr, count_exprs),
            expr(f"percentile(at, {to_sql_array(probabilities)}, present) AS grid"),
        )
    )


def evenly_spaced_probabilities(steps: int) -> list[float]:
    """Return the probabilities 0, 1/steps, ..., 1."""
    return [step / steps for step in range(steps + 1)]


def stack_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns into ``column_index`` and ``value`` rows; non-finite values become null."""
    values = array(*(named(name).cast("double") for name in columns)).cast(
        "array<double>"
    )
    stacked = df.select(*keep, posexplode(values).alias("column_index", "value"))
    return stacked.withColumn("value", finite_or_null("value"))


def interpolate(lower: str, upper: str, position: str) -> Column:
    """Linearly interpolate between the values at the ranks adjacent to ``position``."""
    return expr(f"{lower} + ({upper} - {lower}) * (({position}) - floor({position}))")


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute named quantiles of each group's finite values, interpolated at ``q * (n - 1)``."""
    positions = {
        name: f"{probability}D * (present - 1)"
        for name, probability in quantiles.items()
    }
    ranks = {
        f"{name}_{rounding}": f"{rounding}({position})"
        for name, position in positions.items()
        for rounding in ("floor", "ceil")
    }
    rank_values = values_at_ranks(
        df.select(*by, finite_or_null(value_col).alias("value")), by, ranks
    )
    return rank_values.select(
        *by,
        *(
            interpolate(f"{name}_floor", f"{name}_ceil", position).alias(name)
            for name, position in positions.items()
        ),
    )


def values_at_ranks(
    df: DataFrame, by: Sequence[str], ranks: Mapping[str, str]
) -> DataFrame:
    """Return each group's non-null ``value`` at the named zero-based ranks, in ascending order.

    A rank is a SQL expression over the group's row count (``total``) and non-null count
    (``present``). Both counts are also returned. All-null groups are omitted. ``df`` is read twice.
    """
    bounds = materialize(_estimate_rank_bounds(df, by, ranks))
    non_null = df.filter("value IS NOT NULL")
    if by:
        non_null = join_lookup(non_null, bounds, by, "inner")
    else:
        non_null = non_null.withColumn("bracket", bounds.scalar())

    # Values outside all bounds are counted under the next lower bound and sort just before it.
    in_bounds = " OR ".join(
        f"value BETWEEN bracket.{n}_low AND bracket.{n}_high" for n in ranks
    )
    next_lower_bounds = ", ".join(
        f"IF(bracket.{n}_low > value, bracket.{n}_low, NULL)" for n in ranks
    )
    bin_counts = (
        non_null.selectExpr(
            *by,
            "bracket.total",
            "bracket.present",
            f"{in_bounds} AS is_value",
            f"IF(is_value, value, least({next_lower_bounds}, double('inf'))) AS cell",
        )
        .groupBy(*by, "total", "present", "cell", "is_value")
        .agg(count("*").alias("cell_rows"))
    )
    return _select_cells_at_ranks(bin_counts, by, ranks)


def column_values_at_ranks(
    df: DataFrame, columns: Sequence[str], ranks: Mapping[str, str]
) -> DataFrame:
    """Like :func:`values_at_ranks`, for each column's finite values, keyed by ``column_index``."""
    numeric_cols = (
        named(name).cast("double").alias(f"_{i}") for i, name in enumerate(columns)
    )
    values = df.select(list(numeric_cols) or lit(None).cast("double"))
    window = Window.partitionBy("column_index")
    finite_count = expr("IF(isnan(cell), 0, cell_rows)")
    count_exprs = {
        "total": F.sum("cell_rows").over(window),
        "present": F.sum(finite_count).over(window),
        "rows_so_far": F.sum("cell_rows").over(window.orderBy("cell")),
    }
    contains_rank = " OR ".join(map(_contains_rank_expr, ranks.values()))
    target_bins = materialize(
        count_cells(values, partial(_truncate_to_leading_bits, {}))
        .withColumns(count_exprs)
        .groupBy("column_index", "total", "present")
        .agg(expr(f"collect_list(IF({contains_rank}, cell, NULL)) AS wanted"))
    )
    bins_by_column = dict(target_bins.select("column_index", "wanted").collect())
    bin_counts = (
        count_cells(values, partial(_truncate_to_leading_bits, bins_by_column))
        .filter("NOT isnan(cell)")
        .join(broadcast(target_bins.drop("wanted")), "column_index")
        .withColumn("is_value", lit(True))
    )
    return _select_cells_at_ranks(bin_counts, ["column_index"], ranks)


def _truncate_to_leading_bits(
    opened: Mapping[int, Sequence[float]], chunk: pa.Table
) -> Iterator[np.ndarray]:
    """Bin values by leading bits, preserving order. Values in ``opened`` bins stay exact."""
    mask = np.int64(-1 << 64 - LEADING_BITS)
    for index, column in enumerate(chunk.columns):
        values = column.to_numpy()
        bins = (values.view(np.int64) & mask).view(np.float64)
        np.copyto(bins, values, where=np.isin(bins, opened.get(index, [])))
        bins[~np.isfinite(values)] = np.nan
        yield bins


def _contains_rank_expr(rank: str) -> str:
    return f"{rank} BETWEEN rows_so_far - cell_rows AND rows_so_far - 1"


def _select_cells_at_ranks(
    bin_counts: DataFrame, by: Sequence[str], ranks: Mapping[str, str]
) -> DataFrame:
    """Select each group's ``cell`` at the named ranks using a cumulative sum of ``cell_rows``."""
    cumulative_counts = (
        OrderedGroups.of(materialize(bin_counts), by, ["cell", "is_value"])
        .with_columns(rows_so_far=running_sum("cell_rows"))
        .rows()
    )
    value_or_error = (
        "IF(is_value, cell, raise_error('a rank fell outside its bracket'))"
    )
    agg_exprs = [
        expr(f"max(IF({_contains_rank_expr(rank)}, {value_or_error}, NULL)) AS {name}")
        for name, rank in ranks.items()
    ]
    return cumulative_counts.groupBy(*by, "total", "present").agg(*agg_exprs)


def _estimate_rank_bounds(
    df: DataFrame, by: Sequence[str], ranks: Mapping[str, str]
) -> DataFrame:
    """Return each group's counts and the ``low`` and ``high`` bounds on the value at each rank."""
    sketches = sketch_quantiles(
        df, by, evenly_spaced_probabilities(SKETCH_STEPS), SKETCH_STEPS
    )
    bound_exprs = []
    for name, rank in ranks.items():
        step = f"int(({rank}) / present * {SKETCH_STEPS})"
        bound_exprs += [
            f"coalesce(get(grid, {step} - {BRACKET_STEPS}), double('-inf')) AS {name}_low",
            f"coalesce(get(grid, {step} + 1 + {BRACKET_STEPS}), double('inf')) AS {name}_high",
        ]
    bounds_struct = f"struct(total, present, {', '.join(bound_exprs)}) AS bracket"
    return sketches.filter("present > 0").selectExpr(*by, bounds_struct)
