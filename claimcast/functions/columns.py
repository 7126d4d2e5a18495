"""Helpers for referencing and reshaping columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, lit, map_from_arrays


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its quoted name, since sheet headers may contain dots or spaces."""
    return col(f"`{name}`")


def explode_pairs(values: Mapping[str, Column], name: str, value_name: str) -> Column:
    """Explode ``values`` into one row per entry, with columns named ``name`` and ``value_name``."""
    entries = map_from_arrays(lit(list(values)), array(*values.values()))
    return explode(entries).alias(name, value_name)
