"""DuckDB reference queries for the data quality jobs."""

from claimcast.plans.terms_sql import (
    COST,
    DISTINCT_CLAIMS,
    IS_OUTLIER,
    LOWER_FENCE,
    UPPER_FENCE,
    finite,
    valid_date,
    valid_number,
)
from claimcast.sources.schemas import CLAIMS, DATE_COLUMNS, MASTER_KEYS, MEASURE_COLUMNS

_CHECKS = {
    "missing_vehicle": "vehicle_id IS NULL",
    "missing_date": "claim_date IS NULL",
    "missing_variant": "model_variant IS NULL",
    "missing_cost": f"{COST} IS NULL",
    "repeated_row": "copy_number > 1",
    "date_order": """manufacture_date > sale_date OR sale_date > warranty_start_date
                     OR warranty_start_date > claim_date OR failure_date > claim_date""",
    "cost_outlier": "is_outlier",
}
_CHECKS["any"] = " OR ".join(_CHECKS.values())

AUDIT_FAILURES = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY claim_id) AS copy_number, {IS_OUTLIER} AS is_outlier
    FROM claims)
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, count(*) FILTER ({failure_condition}) AS failed_rows,
               100 * failed_rows / nullif(count(*), 0) AS failed_pct
        FROM numbered"""
    for name, failure_condition in _CHECKS.items()
)

COERCION_COUNTS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, '{kind}' AS kind,
               count(*) FILTER ({column} IS NULL) AS null_cells,
               count(*) FILTER (trim({column}, ' ') = '') AS blank_cells,
               count({cast_fn(column)}) AS valid_cells,
               count(*) FILTER (trim({column}, ' ') <> '' AND {cast_fn(column)} IS NULL) AS invalid_cells
        FROM claim_sheet"""
    for kind, cast_fn, columns in (
        ("date", valid_date, DATE_COLUMNS),
        ("number", valid_number, MEASURE_COLUMNS),
    )
    for column in columns
)

COMPLETENESS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) AS total_rows,
               count(*) - count({finite(column) if column in MEASURE_COLUMNS else column})
                   AS missing_rows,
               100 * (total_rows - missing_rows) / nullif(total_rows, 0) AS complete_pct
        FROM claims""" for column in CLAIMS.names
)

DUPLICATE_FILINGS = f"""
SELECT vehicle_id, component_id, failure_date, count(*) AS claim_count,
       min(claim_id) AS first_claim_id, coalesce(sum({COST}) FILTER (filing > 1), 0) AS extra_cost
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY vehicle_id, component_id, failure_date ORDER BY claim_id) AS filing
    FROM {DISTINCT_CLAIMS})
WHERE vehicle_id IS NOT NULL AND component_id IS NOT NULL AND failure_date IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

_CONFLICTING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{column}]) > 1 THEN '{column}' END"
    for column in CLAIMS.names
)

KEY_CONFLICTS = f"""
SELECT claim_id, count(*) AS row_count, count(DISTINCT sheet) AS versions,
       list_sort(list_distinct([{_CONFLICTING_COLUMNS}])) AS differing_columns
FROM claim_sheet sheet WHERE claim_id IS NOT NULL
GROUP BY claim_id HAVING count(*) > 1
"""

DATE_VIOLATIONS = " UNION ".join(
    f"""SELECT claim_id, '{rule}' AS rule_name,
               (epoch_us({left}) - epoch_us({right})) / 86400000000 AS days_off
        FROM claims WHERE {left} > {right}"""
    for rule, left, right in (
        ("built_after_sale", "manufacture_date", "sale_date"),
        ("sold_after_warranty_start", "sale_date", "warranty_start_date"),
        ("claim_before_warranty_start", "warranty_start_date", "claim_date"),
        ("failure_after_claim", "failure_date", "claim_date"),
    )
)

COST_OUTLIERS = f"""
SELECT claim_id, total_claim_cost_inr,
       CASE WHEN {COST} < {LOWER_FENCE} THEN 'low' ELSE 'high' END AS side,
       {LOWER_FENCE} AS lower_fence, {UPPER_FENCE} AS upper_fence
FROM {DISTINCT_CLAIMS} WHERE {IS_OUTLIER}
"""

UNMATCHED_KEYS = " UNION ALL ".join(
    f"""SELECT '{master_table}' AS master, CAST({join_key} AS VARCHAR) AS key_value,
               count(DISTINCT claim_id) AS claim_count, min(received_at) AS first_received
        FROM claim_feed ANTI JOIN {master_table} USING ({join_key})
        WHERE {join_key} IS NOT NULL GROUP BY {join_key}"""
    for master_table, join_key in MASTER_KEYS.items()
)
