"""Date arithmetic on ``TIMESTAMP_NTZ`` columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    extract,
    lit,
    month,
    to_date,
    trunc,
    year,
)

from claimcast.functions.columns import as_column

DAYS_PER_MONTH = 30
MONTHS_PER_YEAR = 12
SECONDS_PER_DAY = 86_400

# Prediction horizon for a repeat claim: three months of 30 whole days.
HORIZON_DAYS = 3 * DAYS_PER_MONTH


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(to_date(timestamp), "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar months from ``start`` to ``end``, ignoring the day of the month."""
    years = year(end) - year(start)
    return years * MONTHS_PER_YEAR + month(end) - month(start)


def elapsed(start: Column | str, end: Column | str) -> Column:
    """Return the exact time between two timestamps as an interval."""
    return as_column(end) - as_column(start)


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Count complete 24-hour periods between two timestamps, rather than date boundaries."""
    return extract(lit("DAY"), elapsed(start, end)).cast("bigint")


def fractional_days(start: Column | str, end: Column | str) -> Column:
    """Return the time between two timestamps in fractional days."""
    return elapsed(start, end).cast("decimal(20, 6)").cast("double") / SECONDS_PER_DAY


def epoch_micros(timestamp: Column | str) -> Column:
    """Return wall-clock microseconds since 1970-01-01, with no time zone conversion."""
    since_epoch = elapsed(expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp)
    return call_function("div", since_epoch, expr("INTERVAL 1 MICROSECOND"))


def within_horizon(
    start: Column | str, end: Column | str, horizon_days: int = HORIZON_DAYS
) -> Column:
    """Check that ``end`` is at most ``horizon_days`` whole days after ``start``; false on null."""
    limit = expr(f"INTERVAL {horizon_days + 1} DAYS")
    return coalesce(elapsed(start, end) < limit, lit(False))
