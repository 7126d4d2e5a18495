"""Categorical features: impute nulls with the mode, then one-hot encode, dropping the first level.

Free-text columns have unbounded cardinality, so the levels are stored as a table and applied with
joins. Levels that were measured to be small can also be looked up in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    lit,
    octet_length,
    posexplode,
    struct,
    transform,
    when,
)

from claimcast.functions.columns import named
from claimcast.operators.lookups import salted_join
from claimcast.operators.ordering import OrderedGroups, running_sum
from claimcast.sources.tables import with_row_ids
from claimcast.sources.workspace import materialize

# One entry per categorical column: the level's feature slot, or a sentinel below if it has none.
LEVEL_SLOTS = "level_slots"
DROPPED_LEVEL = -1
UNKNOWN_LEVEL = -2

# Per-column broadcast threshold. Each level counts as its byte length plus a fixed row overhead.
MAX_BROADCAST_BYTES = 4 * 2**20
LOOKUP_ROW_BYTES = 64

# Whole-stage codegen fuses consecutive joins into one method, which the JVM won't JIT-compile if it
# is too long. A projection with a lambda ends that method, so slots are collected every few joins.
JOINS_PER_STEP = 6


def level_feature_name(column_name: Column, level: Column) -> Column:
    """Return the name of the one-hot feature for a level."""
    return concat(lit("cat__"), column_name, lit("_"), level)


def fit_levels(df: DataFrame, columns: Sequence[str], first_slot: int) -> DataFrame:
    """Return one row per column and level in a single scan, numbering slots from ``first_slot``."""
    values = array(*(named(name).cast("string") for name in columns)).cast(
        "array<string>"
    )
    counts = materialize(
        df.select(posexplode(values).alias("column_index", "level"))
        .groupBy("column_index", "level")
        .agg(count("*").alias("seen"))
    )
    column_stats = counts.groupBy("column_index").agg(
        expr("min(level) AS first_level"),
        expr("min_by(level, struct(level IS NULL, -seen, level)) AS fill_level"),
        expr("sum(IF(level IS NULL, seen, 0)) AS gaps"),
    )
    levels = counts.filter("level IS NOT NULL").join(
        broadcast(column_stats), "column_index"
    )
    has_slot = expr("level != first_level")
    column_name = get(lit(list(columns)).cast("array<string>"), "column_index")
    return (
        OrderedGroups.of(levels, [], ["column_index", "level"])
        .with_columns(kept_so_far=running_sum(has_slot.cast("int")))
        .rows()
        .select(
            column_name.alias("column_name"),
            "level",
            expr("seen + IF(level = fill_level, gaps, 0) AS row_count"),
            expr("level = fill_level AS is_fill"),
            when(has_slot, level_feature_name(column_name, col("level"))).alias(
                "feature_name"
            ),
            when(has_slot, expr(f"int(kept_so_far - 1 + {first_slot})")).alias("slot"),
        )
    )


class LevelEncoder:
    """Encodes new rows using a stored levels table from :func:`fit_levels`."""

    def __init__(self, columns: Sequence[str], levels: DataFrame) -> None:
        self.columns = tuple(columns)
        self.levels = levels
        fill_level = F.max(when(col("is_fill"), col("level"))).alias("fill")
        size_bytes = F.sum(octet_length("level") + LOOKUP_ROW_BYTES).alias("size")
        slot_range = expr("array(coalesce(min(slot), 0), count(slot)) AS slots")
        summaries = (
            levels.groupBy("column_name")
            .agg(fill_level, size_bytes, slot_range)
            .collect()
        )
        self._slots = {row.column_name: row.slots for row in summaries}
        self._fills = {row.column_name: row.fill for row in summaries}
        self._large = [
            row.column_name for row in summaries if row.size > MAX_BROADCAST_BYTES
        ]

    @property
    def is_small(self) -> bool:
        """Whether every column's levels are small enough to broadcast."""
        return not self._large

    @property
    def slot_ranges(self) -> list[list[int]]:
        """The first slot and slot count of each column."""
        return [self._slots.get(name, [0, 0]) for name in self.columns]

    def with_slots_in_batches(self, df: DataFrame) -> DataFrame:
        """Like :meth:`with_slots`, but use an Arrow UDF instead of joins when :attr:`is_small`.

        Unlike a join, the UDF is pruned from queries that do not read the slots.
        """
        if not (self.is_small and self.columns):
            return self.with_slots(df)
        slot = coalesce("slot", lit(DROPPED_LEVEL)).alias("slot")
        all_levels = self.levels.select(
            "column_name", col("level").cast("binary"), slot
        ).toArrow()
        column_tables = [
            all_levels.filter(pc.field("column_name") == name) for name in self.columns
        ]
        lookups = [
            (
                table["level"].combine_chunks(),
                np.int32([*table["slot"].to_pylist(), UNKNOWN_LEVEL]),
            )
            for table in column_tables
        ]

        @arrow_udf("array<int>")
        def lookup_level_slots(batch: pa.Array) -> pa.Array:
            column_slots = [
                slots.take(
                    pc.index_in(values, levels).fill_null(len(levels)).to_numpy()
                )
                for values, (levels, slots) in zip(batch.flatten(), lookups)
            ]
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(column_slots)
            return pa.ListArray.from_arrays(
                offsets, np.column_stack(column_slots).ravel()
            )

        imputed = (self._filled(name).cast("binary") for name in self.columns)
        udf_input = struct(
            *(column.alias(f"_{index}") for index, column in enumerate(imputed))
        )
        return df.withColumn(LEVEL_SLOTS, lookup_level_slots(udf_input))

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Add the ``LEVEL_SLOTS`` column.

        Columns within the broadcast threshold share one broadcast lookup. Only high-cardinality
        columns need a shuffle join, in which their most frequent levels are salted.
        """
        column_name = col("column_name")
        shared_lookup = broadcast(self._lookup(~column_name.isin(self._large)))
        joined = base_df = with_row_ids(df) if self._large else df
        joined = joined.withColumn(LEVEL_SLOTS, expr("array()::array<int>"))
        for column_batch in batched(self.columns, JOINS_PER_STEP):
            level = "_level"
            slots = [f"_slot_{index}" for index in range(len(column_batch))]
            for name, slot in zip(column_batch, slots):
                key = concat(lit(f"{name}="), self._filled(name))
                if name in self._large:
                    lookup = self._lookup(column_name == name).toDF(level, slot)
                    keyed = joined.withColumn(level, key)
                    keys = base_df.select(key.alias(level))
                    joined = salted_join(keyed, lookup, [level], same_keys=keys)
                else:
                    joined = joined.join(
                        shared_lookup.toDF(level, slot), key == col(level), "left"
                    )
                joined = joined.drop(level)
            new_slots = transform(
                array(*slots), lambda x: coalesce(x, lit(UNKNOWN_LEVEL))
            )
            joined = joined.withColumn(
                LEVEL_SLOTS, concat(LEVEL_SLOTS, new_slots)
            ).drop(*slots)
        return joined.select(*map(named, df.columns), LEVEL_SLOTS)

    def with_feature_names(self, df: DataFrame) -> DataFrame:
        """Add ``active_features`` (feature names) and ``unseen_cells`` (count of unseen levels)."""
        feature_names, unseen = [], []
        for index, name in enumerate(self.columns):
            feature = level_feature_name(lit(name), self._filled(name))
            feature_names.append(when(expr(f"{LEVEL_SLOTS}[{index}] >= 0"), feature))
            unseen.append(
                f"int(`{name}` IS NOT NULL AND {LEVEL_SLOTS}[{index}] = {UNKNOWN_LEVEL})"
            )
        new_columns = {
            "active_features": array_compact(array(*feature_names)),
            "unseen_cells": expr(" + ".join(unseen)),
        }
        return self.with_slots(df).withColumns(new_columns).drop(LEVEL_SLOTS)

    def _lookup(self, wanted: Column) -> DataFrame:
        key = concat("column_name", lit("="), "level")
        return self.levels.filter(wanted).select(
            key, coalesce("slot", lit(DROPPED_LEVEL))
        )

    def _filled(self, name: str) -> Column:
        return coalesce(named(name).cast("string"), lit(self._fills.get(name)))
