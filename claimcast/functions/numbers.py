"""ANSI-safe arithmetic that treats NaN, infinities and zero denominators as missing."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from claimcast.functions.columns import as_column


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, as_column(value))


def finite_sum(value: Column | str) -> Column:
    """Sum the finite values in a group, returning 0 if there are none."""
    return coalesce(F.sum(finite_or_null(value)), lit(0.0))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 where the result is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null where ``total`` is 0."""
    return try_divide(as_column(part) * 100.0, total)


def round_currency(amount: Column | str) -> Column:
    """Round to two decimals (paise), which also hides floating-point noise from summation order."""
    return F.round(amount, 2)
