"""DuckDB SQL reference queries for the feature jobs."""

from claimcast.plans.terms_sql import (
    TYPED_SHEET,
    unpivot_categories,
    finite,
    with_labels,
    month,
)
from claimcast.sources.schemas import MEASURE_COLUMNS

_RATIOS = {
    "parts_to_labour_ratio": finite("parts_cost_inr / nullif(labour_cost_inr, 0)"),
    "cost_per_km": finite("total_claim_cost_inr / nullif(odometer_at_failure_km, 0)"),
    "avg_daily_usage_ratio": finite(
        "odometer_at_failure_km / nullif(months_in_service * 30, 0)"
    ),
    "service_coverage_ratio": finite(
        "months_in_service / nullif(warranty_coverage_months, 0)"
    ),
}
_SEASON_ANGLE = """pi() / 2 * (
    list_position(['spring', 'summer', 'monsoon', 'autumn', 'winter'], lower(season)) - 1)"""
_SEASON_TERMS = {
    f"season_{fn}": f"round({fn}({_SEASON_ANGLE})) + 0" for fn in ("sin", "cos")
}
_FEATURES = {
    **{name: finite(name) for name in MEASURE_COLUMNS},
    **_RATIOS,
    **_SEASON_TERMS,
}


def _alias_columns(columns: dict[str, str]) -> str:
    return ", ".join(f"{expr} AS {name}" for name, expr in columns.items())


def _unpivot_numeric_features(relation: str) -> str:
    return f"""(
    SELECT line, claim_id, unnest({list(_FEATURES)}) AS feature,
           unnest(range({len(_FEATURES)})) AS place,
           unnest([{", ".join(_FEATURES.values())}]) AS value
    FROM {relation})"""


DERIVED_FEATURES = f"""
SELECT claim_id, {_alias_columns(_RATIOS)}, {month("claim_date")} AS claim_month, {_alias_columns(_SEASON_TERMS)}
FROM claims
"""

_CLAIM_CELLS = _unpivot_numeric_features(
    "(SELECT *, row_number() OVER () AS line FROM claims)"
)
_CLIPPED = "least(greatest(coalesce(value, fill_value), lower_bound), upper_bound)"
_SCALED = f"({_CLIPPED} - mean) / scale"

NUMERIC_STATISTICS = f"""
WITH cells AS {_CLAIM_CELLS},
fills AS (SELECT feature, median(value) AS fill_value FROM cells GROUP BY ALL),
bounds AS (
    SELECT feature, fill_value,
           quantile_cont(coalesce(value, fill_value), 0.01) AS lower_bound,
           quantile_cont(coalesce(value, fill_value), 0.99) AS upper_bound
    FROM cells JOIN fills USING (feature) GROUP BY ALL)
SELECT feature, count(line) - count(value) AS missing_rows, fill_value, lower_bound, upper_bound,
       avg({_CLIPPED}) AS mean,
       CASE WHEN count(DISTINCT {_CLIPPED}) = 1 THEN 1 ELSE stddev_pop({_CLIPPED}) END AS scale
FROM (SELECT unnest({list(_FEATURES)}) AS feature)
LEFT JOIN bounds USING (feature) LEFT JOIN cells USING (feature)
GROUP BY feature, fill_value, lower_bound, upper_bound
"""

_SCALED_COLUMNS = {
    name: f"max({_SCALED}) FILTER (feature = '{name}')" for name in _FEATURES
}

SCALED_FEATURES = f"""
SELECT claim_id, {_alias_columns(_SCALED_COLUMNS)}
FROM {_CLAIM_CELLS} JOIN ({NUMERIC_STATISTICS}) USING (feature)
GROUP BY line, claim_id
"""

CATEGORY_LEVELS = f"""
WITH cells AS {unpivot_categories("claims")},
fills AS (
    SELECT place, level AS fill FROM cells WHERE level IS NOT NULL GROUP BY place, level
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY count(*) DESC, level) = 1),
counted AS (
    SELECT place, column_name, fill, coalesce(cells.level, fill) AS level, count(*) AS row_count
    FROM cells JOIN fills USING (place) GROUP BY ALL),
marked AS (SELECT *, level > min(level) OVER (PARTITION BY place) AS kept FROM counted)
SELECT column_name, level, row_count, level = fill AS is_fill,
       CASE WHEN kept THEN 'cat__' || column_name || '_' || level END AS feature_name,
       CAST(CASE WHEN kept THEN 18 + row_number() OVER (PARTITION BY kept ORDER BY place, level) END
            AS INTEGER) AS slot
FROM marked
"""

_ENCODED_SHEET = f"""
WITH sheet AS MATERIALIZED (SELECT *, row_number() OVER () AS line FROM {TYPED_SHEET}),
levels AS MATERIALIZED ({CATEGORY_LEVELS}),
encoded AS (
    SELECT line, claim_id,
           coalesce(list(l.feature_name ORDER BY place) FILTER (l.slot > 0), []) AS active_features,
           coalesce(list(l.slot ORDER BY l.slot) FILTER (l.slot > 0), []) AS active_slots,
           CAST(count(c.level) FILTER (l.level IS NULL) AS INTEGER) AS unseen_cells
    FROM {unpivot_categories("sheet", "line", "claim_id")} c
    LEFT JOIN (FROM levels WHERE is_fill) f ON f.column_name = c.column_name
    LEFT JOIN levels l ON l.column_name = c.column_name AND l.level = coalesce(c.level, f.level)
    GROUP BY line, claim_id)
"""

ONE_HOT_FEATURES = (
    f"{_ENCODED_SHEET} SELECT claim_id, active_features, unseen_cells FROM encoded"
)

SHEET_VECTORS = f"""{_ENCODED_SHEET},
scaled AS (
    SELECT line, list({_SCALED} ORDER BY place) AS numeric_values
    FROM {_unpivot_numeric_features("sheet")} JOIN ({NUMERIC_STATISTICS}) USING (feature) GROUP BY line)
SELECT claim_id, CAST((SELECT 19 + count(slot) FROM levels) AS INTEGER) AS vector_size,
       numeric_values, active_slots
FROM encoded JOIN scaled USING (line)
"""

TRAINING_ROWS = f"""
SELECT claim_id, vehicle_id, claim_date, {month("claim_date")} AS claim_month,
       total_claim_cost_inr, next_claim_date, label AS target_claim_next_3m
FROM {with_labels(TYPED_SHEET, "claim_date, claim_id, total_claim_cost_inr")}
WHERE vehicle_id IS NOT NULL AND claim_date IS NOT NULL
"""

FEATURE_DRIFT = f"""
WITH sides AS (SELECT *, 0 AS line FROM claims UNION ALL SELECT *, 1 FROM {TYPED_SHEET}),
numbers AS {_unpivot_numeric_features("sides")},
edges AS (
    SELECT feature, [sorted[1 + step * (len(sorted) - 1) // 10] FOR step IN range(1, 10)] AS deciles
    FROM (SELECT feature, list(value ORDER BY value) FILTER (line = 0 AND value NOTNULL) AS sorted
          FROM numbers GROUP BY feature)),
cells AS (
    SELECT feature, line, CASE WHEN value NOTNULL
           THEN coalesce(len([1 FOR edge IN deciles IF edge <= value]), 0)::TEXT END AS level
    FROM numbers JOIN edges USING (feature)
    UNION ALL SELECT column_name, line, level FROM {unpivot_categories("sides", "line")}),
shares AS (
    SELECT feature, level, sum(1 - line) AS old_rows, sum(line) AS new_rows,
           (old_rows + 0.5) / sum(old_rows + 0.5) OVER (PARTITION BY feature) AS p,
           (new_rows + 0.5) / sum(new_rows + 0.5) OVER (PARTITION BY feature) AS q
    FROM cells GROUP BY feature, level)
SELECT feature, count(*) AS "groups",
       100 * sum(old_rows * (level ISNULL)::INT) / nullif(sum(old_rows), 0) AS history_missing_pct,
       100 * sum(new_rows * (level ISNULL)::INT) / nullif(sum(new_rows), 0) AS fresh_missing_pct,
       CASE WHEN sum(old_rows) > 0 AND sum(new_rows) > 0 THEN sum((q - p) * ln(q / p)) END AS psi,
       (1 / nullif(sum(old_rows), 0) + 1 / nullif(sum(new_rows), 0))
           * (count(*) - 1 + 2 * sqrt(2 * (count(*) - 1))) AS chance_psi,
       CASE WHEN psi < chance_psi + 0.1 THEN 'stable' WHEN psi < chance_psi + 0.25 THEN 'watch'
            WHEN psi >= chance_psi + 0.25 THEN 'shifted' END AS verdict
FROM shares GROUP BY feature
"""
