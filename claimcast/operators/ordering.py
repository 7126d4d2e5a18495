"""Skew-resistant window functions.

A standard window sorts each group in one task. That does not scale for the pool account that
dealers use for unregistered vehicles, for a fleet-wide scoring run, or for any global rank. This
module samples the sort keys to range-partition large groups into blocks, evaluates the window per
block, and supplies cross-block aggregates through a small broadcast table. Normal-sized groups are
not split, and the rows are shuffled once::

    histories = OrderedGroups.of(claims, ["vehicle_id"], ["claim_date", "claim_id"])
    histories.with_columns(visit=position(), next_date=lead_value("claim_date")).rows()

There are at most about ``MAX_BLOCKS`` block boundaries regardless of input size, which bounds all
data collected or broadcast here. Sampling affects partition balance only, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    expr,
    get,
    isnotnull,
    least,
    lit,
    row_number,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from claimcast.functions.columns import as_column
from claimcast.session import get_shuffle_partitions

MIN_BLOCK_ROWS_SETTING = "spark.claimcast.minBlockRows"
MIN_BLOCK_ROWS = 10_000
BLOCKS_PER_PARTITION = 4
MAX_BLOCKS = 100_000
SAMPLES_PER_BLOCK = 16

_KEY = "_sort_key"
_CUTS = "_cuts"
_BLOCK = "_block"
_NEXT_CUT = "_next_cut"
_FRAME_THROUGH_CURRENT_ROW = Window.unboundedPreceding, Window.currentRow
_FRAME_BEFORE_CURRENT_ROW = Window.unboundedPreceding, -1
_FRAME_UNBOUNDED = Window.unboundedPreceding, Window.unboundedFollowing


@dataclass(frozen=True)
class BlockWindow:
    """A window function whose ``value`` combines a per-block window with a cross-block aggregate.

    The cross-block aggregate applies ``combine`` to ``source`` over ``blocks``, a frame of the
    group's blocks relative to the current one. It is null for groups that are not split.
    """

    value: Callable[[WindowSpec, Column], Column]
    combine: Callable[[Column], Column] | None = None
    source: Column | None = None
    blocks: tuple[int, int] = _FRAME_BEFORE_CURRENT_ROW


def lead_value(sort_column: str) -> BlockWindow:
    """Return the next row's value of a sort key column, or null for a group's last row.

    No cross-block aggregate is needed: each boundary is the sort key of the next block's first row.
    """
    next_boundary = col(_NEXT_CUT)[sort_column]
    lead = call_function("lead", col(sort_column), lit(1), next_boundary)
    return BlockWindow(lambda window_spec, _: lead.over(window_spec))


def position() -> BlockWindow:
    """Return the 1-based row number within the group, as a ``bigint``."""

    def evaluate(window_spec: WindowSpec, row_offset: Column) -> Column:
        return row_number().over(window_spec).cast("bigint") + coalesce(
            row_offset, lit(0)
        )

    return BlockWindow(evaluate, F.sum, lit(1))


def running_sum(column: Column | str) -> BlockWindow:
    """Return the cumulative sum through the current row, null until the first non-null value."""

    def evaluate(window_spec: WindowSpec, preceding_sum: Column) -> Column:
        block_sum = F.sum(column).over(
            window_spec.rowsBetween(*_FRAME_THROUGH_CURRENT_ROW)
        )
        return coalesce(block_sum + preceding_sum, block_sum, preceding_sum)

    return BlockWindow(evaluate, F.sum, as_column(column))


def running_min(column: Column | str) -> BlockWindow:
    """Return the cumulative minimum through the current row."""

    def evaluate(window_spec: WindowSpec, preceding_min: Column) -> Column:
        return least(
            F.min(column).over(window_spec.rowsBetween(*_FRAME_THROUGH_CURRENT_ROW)),
            preceding_min,
        )

    return BlockWindow(evaluate, F.min, as_column(column))


def group_total(column: Column | str) -> BlockWindow:
    """Return the sum over the row's entire group."""

    def evaluate(window_spec: WindowSpec, cross_block_sum: Column) -> Column:
        return coalesce(
            cross_block_sum,
            F.sum(column).over(window_spec.rowsBetween(*_FRAME_UNBOUNDED)),
        )

    return BlockWindow(evaluate, F.sum, as_column(column), _FRAME_UNBOUNDED)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped and ordered for windowing. Call :meth:`with_columns`, then :meth:`rows`."""

    frame: DataFrame
    by: tuple[str, ...]
    within_block: WindowSpec
    any_cut: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        sort_keys: Sequence[Column | str],
        descending: bool = False,
    ) -> OrderedGroups:
        """Group ``df`` and order each group by ``sort_keys``, treating null as the lowest value.

        ``df`` is read more than once, so it should be a scan or a materialized result. Rows with
        equal sort keys share a block, so end ``sort_keys`` with a row id if a row can have a very
        large number of duplicates.
        """
        keyed_df = df.withColumn(_KEY, struct(*sort_keys))
        boundaries_df, max_boundaries = _sample_block_boundaries(
            keyed_df.select(*by, _KEY), by, descending
        )
        keyed_df = (
            _join_block_values(keyed_df, boundaries_df, by)
            if by
            else keyed_df.withColumn(_CUTS, boundaries_df.scalar())
        )
        assigned_df = with_rank_in_array(
            keyed_df, _KEY, _CUTS, max_boundaries, _BLOCK, descending
        ).withColumns(
            {_NEXT_CUT: get(_CUTS, _BLOCK), _BLOCK: when(isnotnull(_CUTS), col(_BLOCK))}
        )
        direction = desc if descending else asc
        window_spec = Window.partitionBy(*by, _BLOCK).orderBy(
            *map(direction, sort_keys)
        )
        return cls(
            assigned_df.drop(_KEY, _CUTS), tuple(by), window_spec, max_boundaries > 0
        )

    def with_columns(self, **windows: BlockWindow) -> OrderedGroups:
        """Add a column per window function. Functions in one call share one broadcast table."""
        cross_block_windows = {
            f"_carried_{name}": window
            for name, window in windows.items()
            if self.any_cut and window.combine
        }
        df = self.frame
        if cross_block_windows:
            df = _join_block_values(
                df, self._carried(cross_block_windows), [*self.by, _BLOCK]
            )
        columns = {}
        for name, window in windows.items():
            cross_block_agg = (
                col(f"_carried_{name}")
                if f"_carried_{name}" in cross_block_windows
                else lit(None)
            )
            columns[name] = window.value(self.within_block, cross_block_agg)
        return replace(self, frame=df.withColumns(columns).drop(*cross_block_windows))

    def rows(self) -> DataFrame:
        """Return the DataFrame with all added columns, dropping the internal block columns."""
        return self.frame.drop(_BLOCK, _NEXT_CUT)

    def _carried(self, windows: dict[str, BlockWindow]) -> DataFrame:
        """Compute the cross-block aggregates, with one row per block of each split group."""
        window_spec = Window.partitionBy(*self.by).orderBy(_BLOCK)
        cross_block_aggs = {
            name: window.combine(col(name)).over(
                window_spec.rowsBetween(*window.blocks)
            )
            for name, window in windows.items()
        }
        return (
            self.frame.where(isnotnull(_BLOCK))
            .groupBy(*self.by, _BLOCK)
            .agg(
                *(
                    window.combine(window.source).alias(name)
                    for name, window in windows.items()
                )
            )
            .withColumns(cross_block_aggs)
        )


def with_rank(
    df: DataFrame,
    output_column: str,
    sort_keys: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number in ascending ``sort_keys`` order, globally or within groups."""
    return (
        OrderedGroups.of(df, by, sort_keys)
        .with_columns(**{output_column: position()})
        .rows()
    )


def with_rank_in_array(
    df: DataFrame,
    value: str,
    sorted_array: str,
    max_length: int,
    output_column: str,
    descending: bool = False,
) -> DataFrame:
    """Add the number of array elements that sort at or before ``value``, using binary search."""
    comparison = ">=" if descending else "<="
    df = df.withColumn(output_column, lit(0))
    for power in reversed(range(max_length.bit_length())):
        step = 1 << power
        probe = f"get({sorted_array}, {output_column} + {step - 1})"
        df = df.withColumn(
            output_column,
            expr(f"{output_column} + IF({probe} {comparison} {value}, {step}, 0)"),
        )
    return df


def compute_rows_per_block(spark: SparkSession, row_count: int) -> int:
    """Return the size above which a group is split: a fraction of an average shuffle partition."""
    block_count = min(get_shuffle_partitions(spark) * BLOCKS_PER_PARTITION, MAX_BLOCKS)
    min_rows = int(spark.conf.get(MIN_BLOCK_ROWS_SETTING, str(MIN_BLOCK_ROWS)))
    return max(min_rows, math.ceil(row_count / block_count))


def _sample_block_boundaries(
    keys_df: DataFrame, by: Sequence[str], descending: bool
) -> tuple[DataFrame, int]:
    """Return sorted boundaries for groups larger than a block, and the maximum count per group."""
    spark = keys_df.sparkSession
    row_count = keys_df.count()
    rows_per_block = compute_rows_per_block(spark, row_count)
    samples_per_block = min(SAMPLES_PER_BLOCK, rows_per_block)
    sorted_keys_expr = f"sort_array(collect_list({_KEY}), {not descending})"
    boundaries_expr = (
        f"filter({sorted_keys_expr}, (key, i) -> i > 0 AND i % {samples_per_block} = 0)"
    )
    boundaries_df = (
        keys_df.sample(samples_per_block / rows_per_block, seed=0)
        .groupBy(*by)
        .agg(expr(boundaries_expr).alias(_CUTS))
        .where(size(_CUTS) > 0)
    )
    arrow_table = (
        boundaries_df.toArrow()
        if row_count > rows_per_block
        else to_arrow_schema(boundaries_df.schema).empty_table()
    )
    return spark.createDataFrame(arrow_table, boundaries_df.schema), max(
        map(len, arrow_table[_CUTS]), default=0
    )


def _join_block_values(
    df: DataFrame, block_values: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join a broadcast table of at most a few rows per boundary, using null-safe equality."""
    aliases = {key: f"_of_{key}" for key in join_keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    lookup_df = broadcast(block_values.withColumnsRenamed(aliases))
    return df.join(lookup_df, join_condition, "left").drop(*aliases.values())
