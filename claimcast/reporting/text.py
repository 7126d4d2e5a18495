"""Render a single run's report as plain text for the terminal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from claimcast.reporting.sections import SECTION_TITLES

MAX_VALUE_WIDTH = 30


def render_run(report_lines: DataFrame, run_id: int) -> str:
    """Render a run's report sections as text.

    Collecting to the driver is safe: a report has fewer than 100 lines regardless of run size.
    """
    rows = report_lines.filter(col("run_id") == run_id).fillna("").collect()
    rows.sort(key=lambda row: row.position)
    return "\n\n".join(
        _render_section(title, [row for row in rows if row.section == section])
        for section, title in SECTION_TITLES.items()
    )


def _render_section(title: str, rows: Sequence[Row]) -> str:
    label_width = max((len(row.label) for row in rows), default=0)
    value_width = min(max((len(row.value) for row in rows), default=0), MAX_VALUE_WIDTH)
    body = [
        f"  {row.label:<{label_width}}  {row.value:>{value_width}}  {row.note}".rstrip()
        for row in rows
    ]
    return "\n".join([title, "-" * len(title), *(body or ["  Nothing to show."])])
