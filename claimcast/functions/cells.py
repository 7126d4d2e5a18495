"""Date and number parsing for string columns. Malformed values become null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, nanvl

# Spark's casts alone are too permissive: they parse '1.0d' as a number and '44927' as a year.
DATE_PATTERN = (
    r"^ *+(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *+\z"
)
NUMBER_PATTERN = r"^ *+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def _cast_if_matches(name: str, pattern: str, data_type: str) -> Column:
    return expr(
        f"IF(`{name}` RLIKE r'{pattern}', try_cast(`{name}` AS {data_type}), NULL)"
    )


def parse_date(name: str) -> Column:
    """Parse ``YYYY-MM-DD``, with an optional ``HH:MM:SS``, as a timestamp without time zone."""
    return _cast_if_matches(name, DATE_PATTERN, "TIMESTAMP_NTZ")


def parse_number(name: str) -> Column:
    """Parse a number in decimal or scientific notation as a finite double."""
    # Modulo infinity preserves finite values and turns an overflow such as '1e999' into NaN. A
    # conditional on the value would make Spark parse the string twice.
    return nanvl(_cast_if_matches(name, NUMBER_PATTERN, "DOUBLE") % math.inf, lit(None))
