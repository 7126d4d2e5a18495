"""Display formatting for report sections. Missing values render as 'N/A'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    floor,
    greatest,
    least,
    lit,
    repeat,
    when,
)

from claimcast.functions.columns import as_column
from claimcast.functions.numbers import finite_or_null

NOT_AVAILABLE = "N/A"
RUPEE = "₹"
MAX_BAR_WIDTH = 50


def format_or_na(value: Column | str) -> Column:
    """Cast a value to string, replacing null with 'N/A'."""
    return coalesce(as_column(value).cast("string"), lit(NOT_AVAILABLE))


def format_number(
    value: Column | str, decimals: int = 2, prefix: str = "", unit: str = ""
) -> Column:
    """Format a number with thousands separators, e.g. '1,234.50'."""
    formatted = F.format_number(finite_or_null(value), decimals)
    return format_or_na(concat(lit(prefix), formatted, lit(unit)))


def percent_text(share: Column | str) -> Column:
    """Format a fraction as a percentage, e.g. 0.125 as '12.50%'."""
    return format_number(as_column(share) * 100, unit="%")


def rupee_text(amount: Column | str) -> Column:
    """Format an amount in whole rupees, e.g. '₹1,235'."""
    return format_number(amount, decimals=0, prefix=RUPEE)


def rupee_change_text(change: Column | str) -> Column:
    """Format a change in whole rupees with a leading sign, e.g. '+₹1,235' or '-₹80'."""
    change = as_column(change)
    sign = when(change > 0, "+").when(change < 0, "-").otherwise("")
    return concat(sign, rupee_text(F.abs(change)))


def month_text(month: Column | str, full_name: bool = False) -> Column:
    """Format a month as 'Mar 2025', or as 'March 2025' if ``full_name`` is set."""
    return format_or_na(date_format(month, "MMMM yyyy" if full_name else "MMM yyyy"))


def percent_bar(pct: Column | str) -> Column:
    """Render a text bar with one block per two percentage points."""
    blocks = least(coalesce(floor(as_column(pct) / 2), lit(0)), lit(MAX_BAR_WIDTH))
    return repeat(lit("█"), greatest(blocks, lit(0)).cast("int"))
