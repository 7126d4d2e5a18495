"""Shared DuckDB SQL fragments for the queries that define job results."""

from claimcast.sources.schemas import CATEGORY_COLUMNS, DATE_COLUMNS, MEASURE_COLUMNS


def finite(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def valid_number(cell: str) -> str:
    """Return SQL that parses a string as a finite double, or null if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    number = finite(f"TRY_CAST(trim({cell}, ' ') AS DOUBLE)")
    return f"(CASE WHEN regexp_full_match({cell}, '{pattern}') THEN {number} END)"


def valid_date(cell: str) -> str:
    """Return SQL that parses a string as a timestamp, or null if invalid."""
    pattern = (
        " *[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])? *"
    )
    is_date = f"regexp_full_match({cell}, '{pattern}') AND trim({cell}, ' ') >= '0001'"
    return f"(CASE WHEN {is_date} THEN TRY_CAST(trim({cell}, ' ') AS TIMESTAMP) END)"


def month(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the first day of its month."""
    return f"CAST(date_trunc('month', {timestamp}) AS DATE)"


def within_horizon(start: str, end: str) -> str:
    """Return SQL that checks whether ``end`` is less than 91 days after ``start``."""
    return f"coalesce({end} < {start} + INTERVAL 91 DAY, false)"


def whole_days(start: str, end: str) -> str:
    """Return SQL that counts the full 24-hour periods between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) // 86400000000)"


def risk_band(score: str) -> str:
    """Return SQL that maps a score to its risk band."""
    return (
        f"(CASE WHEN {score} > 0.7 THEN 'high' WHEN {score} < 0.3 THEN 'low'"
        f" WHEN {score} IS NOT NULL THEN 'medium' END)"
    )


def with_labels(relation: str, order_by: str = "claim_date, claim_id") -> str:
    """Return a subquery that adds the vehicle's next claim and the label to each row."""
    has_vehicle_and_date = "vehicle_id IS NOT NULL AND claim_date IS NOT NULL"
    return f"""(
    SELECT *, CAST({within_horizon("claim_date", "next_claim_date")} AS INTEGER) AS label
    FROM (
        SELECT *,
               CASE WHEN {has_vehicle_and_date} THEN lead(claim_id) OVER history END AS next_claim_id,
               CASE WHEN {has_vehicle_and_date} THEN lead(claim_date) OVER history END AS next_claim_date
        FROM {relation}
        WINDOW history AS (PARTITION BY vehicle_id, claim_date IS NULL ORDER BY {order_by})))"""


def error_metrics(actual: str, forecast: str) -> str:
    """Return SQL aggregate expressions for ``rmse``, ``mae`` and ``mape``."""
    abs_pct_error = f"abs(({actual} - {forecast}) / nullif({actual}, 0)) * 100"
    return (
        f"sqrt(avg(pow({actual} - {forecast}, 2))) AS rmse, avg(abs({actual} - {forecast})) AS mae,"
        f" avg({abs_pct_error}) FILTER ({abs_pct_error} <= 500) AS mape"
    )


def unpivot_categories(relation: str, *passthrough_columns: str) -> str:
    """Return a subquery that unpivots categories into ``place``, ``column_name`` and ``level``."""
    selects = (
        f"SELECT {index} AS place, '{name}' AS column_name, {name} AS level, {', '.join(passthrough_columns)}"
        f" FROM {relation}"
        for index, name in enumerate(CATEGORY_COLUMNS)
    )
    return f"({' UNION ALL '.join(selects)})"


COST = finite("total_claim_cost_inr")
DISTINCT_CLAIMS = "(SELECT DISTINCT ON (claim_id) * FROM claims)"
LATEST_CLAIM_WINDOW = (
    "PARTITION BY vehicle_id ORDER BY claim_date DESC NULLS FIRST, claim_id DESC"
)
FLEET_RUNS = "(SELECT run_id FROM model_runs WHERE run_scope = 'fleet')"

TYPED_SHEET = f"""(
    SELECT * REPLACE (
        {", ".join(f"{valid_date(name)} AS {name}" for name in DATE_COLUMNS)},
        {", ".join(f"{valid_number(name)} AS {name}" for name in MEASURE_COLUMNS)})
    FROM claim_sheet)"""

COMBINED_CHANNELS = f"""(
    SELECT * REPLACE ({", ".join(f"{finite(name)} AS {name}" for name in MEASURE_COLUMNS)}),
           false AS in_sheet
    FROM claims
    UNION ALL SELECT *, true FROM {TYPED_SHEET})"""

CHANNEL_RECORDS = f"""(
    SELECT *, CASE WHEN claim_id IS NULL THEN 'no_id'
                   WHEN count(*) OVER (PARTITION BY claim_id) > 1 THEN 'conflict'
                   ELSE 'kept' END AS status
    FROM (
        SELECT * EXCLUDE (in_sheet), count(*) FILTER (NOT in_sheet) AS claims_rows,
               count(*) FILTER (in_sheet) AS sheet_rows
        FROM {COMBINED_CHANNELS} GROUP BY ALL))"""

TYPED_SCORES = (
    f"(SELECT * REPLACE ({valid_number('risk_score')} AS risk_score) FROM past_scores)"
)

DATED_FORECASTS = f"""(
    SELECT run_id, model_variant, {month(valid_date("forecast_date"))} AS month,
           {valid_number("forecasted_cost")} AS forecast
    FROM past_forecasts WHERE month IS NOT NULL AND forecast IS NOT NULL)"""

LATEST_CHANGES = """(
    SELECT * FROM claim_feed
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY change_id DESC) = 1)"""

FENCES = f"""(
    SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (SELECT quantile_cont({COST}, 0.25) AS q1, quantile_cont({COST}, 0.75) AS q3
          FROM claims))"""
LOWER_FENCE = f"(SELECT lower_fence FROM {FENCES})"
UPPER_FENCE = f"(SELECT upper_fence FROM {FENCES})"
IS_OUTLIER = f"coalesce({COST} < {LOWER_FENCE} OR {COST} > {UPPER_FENCE}, false)"


def build_cost_panel(relation: str) -> str:
    """Return a subquery of monthly costs per variant, with missing months filled with zero."""
    return f"""(
    WITH cells AS (
        SELECT model_variant, {month("claim_date")} AS month, count(*) AS n, sum({COST}) AS total
        FROM {relation}
        WHERE model_variant IS NOT NULL AND claim_date IS NOT NULL AND {COST} IS NOT NULL
        GROUP BY ALL),
    calendar AS (
        SELECT model_variant,
               unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
        FROM cells GROUP BY model_variant)
    SELECT model_variant, month, coalesce(n, 0) AS claim_rows, coalesce(total, 0) AS cost
    FROM calendar LEFT JOIN cells USING (model_variant, month))"""
