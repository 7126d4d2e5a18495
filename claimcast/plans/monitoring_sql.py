"""DuckDB reference queries for the monitoring jobs."""

from claimcast.plans.terms_sql import (
    CHANNEL_RECORDS,
    COST,
    DATED_FORECASTS,
    DISTINCT_CLAIMS,
    FLEET_RUNS,
    TYPED_SCORES,
    risk_band,
    error_metrics,
    build_cost_panel,
    valid_date,
    valid_number,
)

_LATER_CLAIMS = f"""
    FROM {DISTINCT_CLAIMS} c
    WHERE c.vehicle_id = s.vehicle_id
      AND c.claim_date > s.scored_at AND c.claim_date < s.scored_at + INTERVAL 91 DAY"""

_LABELLED_SCORES = f"""(
    SELECT run_id, scored_at, risk_score, EXISTS (SELECT 1 {_LATER_CLAIMS}) AS positive,
           (SELECT sum({COST}) {_LATER_CLAIMS}) AS later_cost
    FROM {TYPED_SCORES} s
    WHERE vehicle_id IS NOT NULL AND scored_at IS NOT NULL AND risk_score IS NOT NULL)"""

CLASSIFICATION_METRICS = f"""
SELECT run_id,
       count(*) FILTER (NOT positive AND risk_score < 0.5) AS tn,
       count(*) FILTER (NOT positive AND risk_score >= 0.5) AS fp,
       count(*) FILTER (positive AND risk_score < 0.5) AS fn,
       count(*) FILTER (positive AND risk_score >= 0.5) AS tp,
       (tn + tp) / count(*) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       tn / nullif(tn + fp, 0) AS specificity,
       fp / nullif(tn + fp, 0) AS false_positive_rate,
       fn / nullif(fn + tp, 0) AS false_negative_rate
FROM {_LABELLED_SCORES} GROUP BY run_id
"""


def _rank_sum_auc(relation: str, group_key: str) -> str:
    return f"""
SELECT {group_key}, count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives,
       (sum(mid_rank) FILTER (positive) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc_roc
FROM (
    SELECT *, rank() OVER (PARTITION BY {group_key} ORDER BY risk_score)
              + (count(*) OVER (PARTITION BY {group_key}, risk_score) - 1) / 2 AS mid_rank
    FROM {relation})
GROUP BY {group_key}
"""


AUC_BY_RUN = _rank_sum_auc(_LABELLED_SCORES, "run_id")
AUC_BY_SCOPE = _rank_sum_auc(
    f"{_LABELLED_SCORES} JOIN model_runs USING (run_id)", "run_scope"
)

THRESHOLD_SWEEP = f"""
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold_pct) = 1 AS is_best
FROM (
    SELECT run_id, CAST(pct AS INTEGER) AS threshold_pct,
           count(*) FILTER (risk_score >= pct / 100) AS flagged,
           count(*) FILTER (risk_score >= pct / 100 AND positive) AS tp,
           coalesce(tp / nullif(flagged, 0), 0) AS "precision",
           coalesce(tp / nullif(count(*) FILTER (positive), 0), 0) AS recall,
           coalesce(2 * tp / nullif(flagged + count(*) FILTER (positive), 0), 0) AS f1
    FROM (SELECT *, unnest(range(5, 100, 5)) AS pct FROM {_LABELLED_SCORES})
    GROUP BY run_id, pct)
"""

DECILE_LIFT = f"""
SELECT *, claimed / scored AS claim_rate,
       claim_rate / nullif(sum(claimed) OVER run / sum(scored) OVER run, 0) AS lift,
       100 * sum(claimed) OVER (run ORDER BY decile)
           / nullif(sum(claimed) OVER run, 0) AS captured_pct
FROM (
    SELECT run_id, CAST(10 * riskier // total + 1 AS INTEGER) AS decile, count(*) AS scored,
           count(*) FILTER (positive) AS claimed, min(risk_score) AS lowest_score,
           avg(risk_score) AS mean_score
    FROM (
        SELECT *, rank() OVER (PARTITION BY run_id ORDER BY risk_score DESC) - 1 AS riskier,
               count(*) OVER (PARTITION BY run_id) AS total
        FROM {_LABELLED_SCORES})
    GROUP BY run_id, decile)
WINDOW run AS (PARTITION BY run_id)
"""

BAND_OUTCOMES = f"""
SELECT run_id, {risk_band("risk_score")} AS band, count(*) AS scored,
       count(*) FILTER (positive) AS claimed, claimed / scored AS claim_rate,
       avg(risk_score) AS mean_score, coalesce(sum(later_cost), 0) AS claim_cost
FROM {_LABELLED_SCORES} GROUP BY 1, 2
"""

ERRORS_BY_VARIANT = f"""
SELECT run_id, model_variant, points, rmse, mae, mape_points, mape
FROM (
    SELECT run_id, model_variant, count(*) AS points, {error_metrics("booked_cost", "forecast")},
           count(*) FILTER (abs((booked_cost - forecast) / nullif(booked_cost, 0)) * 100 <= 500)
               AS mape_points
    FROM (SELECT *, {valid_number("forecasted_cost")} AS forecast FROM past_forecasts)
    WHERE model_variant IS NOT NULL AND forecast IS NOT NULL AND isfinite(booked_cost)
    GROUP BY run_id, model_variant)
"""

ERRORS_BY_RUN = f"""
SELECT run_id, count(points) AS variants, avg(rmse) AS rmse, avg(mae) AS mae,
       count(mape) AS mape_variants, avg(mape) AS mape
FROM (SELECT DISTINCT run_id FROM past_forecasts) LEFT JOIN ({ERRORS_BY_VARIANT}) USING (run_id)
GROUP BY run_id
"""

INTERVAL_COVERAGE = """
SELECT run_id, count(*) AS points,
       100 * count(*) FILTER (booked_cost BETWEEN lower_ci_80 AND upper_ci_80) / points
           AS inside_80_pct,
       100 * count(*) FILTER (booked_cost BETWEEN lower_ci_95 AND upper_ci_95) / points
           AS inside_95_pct,
       count(*) FILTER (booked_cost > upper_ci_95) AS above_95,
       avg(upper_ci_95 - lower_ci_95) AS mean_width_95
FROM past_forecasts
WHERE isfinite(booked_cost) AND isfinite(lower_ci_80) AND isfinite(upper_ci_80)
  AND isfinite(lower_ci_95) AND isfinite(upper_ci_95)
GROUP BY run_id
"""

_FLEET_FORECASTS = f"""(
    SELECT run_id, model_variant, month, sum(forecast) AS forecast
    FROM {DATED_FORECASTS} WHERE run_id IN {FLEET_RUNS} AND model_variant IS NOT NULL
    GROUP BY ALL)"""

LAST_WINDOW_ERRORS = f"""
WITH series AS (
    SELECT *, CAST(count(*) OVER (PARTITION BY model_variant) AS INTEGER) AS n_months,
           4 - row_number() OVER (PARTITION BY model_variant ORDER BY month DESC) AS place
    FROM {build_cost_panel("claims")}),
planned AS (
    SELECT *, count(*) OVER (PARTITION BY run_id, model_variant) AS planned_months,
           row_number() OVER (PARTITION BY run_id, model_variant ORDER BY month) AS place
    FROM {_FLEET_FORECASTS}),
compared AS (
    SELECT run_id, model_variant, {error_metrics("cost", "forecast")}
    FROM planned JOIN series USING (model_variant, place)
    WHERE n_months >= 6 AND planned_months >= 3 GROUP BY run_id, model_variant)
SELECT run_id, model_variant, n_months, rmse, mae, mape
FROM (SELECT DISTINCT run_id, model_variant FROM planned)
JOIN (SELECT DISTINCT model_variant, n_months FROM series) USING (model_variant)
LEFT JOIN compared USING (run_id, model_variant)
"""

BUDGET_VARIANCE = f"""
SELECT *,
       round(sum(variance) OVER (PARTITION BY run_id, model_variant ORDER BY month), 2)
           AS running_variance,
       100 * variance / nullif(budget, 0) AS variance_pct
FROM (
    SELECT run_id, model_variant, month, round(forecast, 2) AS budget,
           round(coalesce(cost, 0), 2) AS actual, round(actual - budget, 2) AS variance
    FROM {_FLEET_FORECASTS} LEFT JOIN {build_cost_panel("claims")} USING (model_variant, month)
    WHERE month <= (SELECT max(claim_date) FROM claims))
"""

_TRIAGE_CASES = f"""(
    SELECT run_id, scored_at, EXISTS (SELECT 1 {_LATER_CLAIMS}) AS claimed,
           (SELECT sum({COST}) {_LATER_CLAIMS}) AS later_cost,
           CASE WHEN EXISTS (SELECT 1 {_LATER_CLAIMS} AND c.claim_date <= s.ends) THEN 'early'
                WHEN EXISTS (
                    SELECT 1 FROM outreach_contacts o
                    WHERE o.run_id = s.run_id AND o.vehicle_id = s.vehicle_id
                      AND o.contacted_at BETWEEN s.scored_at AND s.ends
                      AND lower(trim(o.action, ' ')) IS DISTINCT FROM 'no_answer') THEN 'reached'
                ELSE 'unreached' END AS side
    FROM (
        SELECT run_id, vehicle_id, min(scored_at) AS scored_at,
               min(scored_at) + INTERVAL 14 DAY AS ends
        FROM {TYPED_SCORES}
        WHERE vehicle_id IS NOT NULL AND scored_at IS NOT NULL AND risk_score > 0.7
        GROUP BY ALL) s)"""


def _build_prevention_query(group_key: str) -> str:
    cohort_aggregates = (
        f"""count(*) FILTER (side = '{cohort}') AS {cohort}_vehicles,
            count(*) FILTER (side = '{cohort}' AND claimed) AS {cohort}_claimed,
            {cohort}_claimed / nullif({cohort}_vehicles, 0) AS {cohort}_rate,
            coalesce(sum(later_cost) FILTER (side = '{cohort}'), 0) AS {cohort}_cost"""
        for cohort in ("reached", "unreached")
    )
    return f"""
SELECT {group_key}, count(*) FILTER (side = 'early') AS early_claimants, {", ".join(cohort_aggregates)},
       1 - reached_rate / nullif(unreached_rate, 0) AS prevention_rate
FROM {_TRIAGE_CASES} GROUP BY 1
"""


def _truncate_to_quarter(timestamp_expr: str) -> str:
    return f"CAST(date_trunc('quarter', {timestamp_expr}) AS DATE) AS quarter"


PREVENTION_BY_RUN = _build_prevention_query("run_id")

QUARTERLY_KPIS = f"""
WITH quarters AS (
    SELECT {_truncate_to_quarter("claim_date")}, coalesce(sum(total_claim_cost_inr), 0) AS cost,
           count(service_capacity_score) AS rated, avg(service_capacity_score) AS service
    FROM {CHANNEL_RECORDS} WHERE status = 'kept' AND claim_date IS NOT NULL GROUP BY 1),
points AS (
    SELECT {_truncate_to_quarter(valid_date("forecast_date"))},
           abs((booked_cost - {valid_number("forecasted_cost")}) / nullif(booked_cost, 0)) * 100
               AS miss
    FROM past_forecasts WHERE model_variant IS NOT NULL AND isfinite(booked_cost)),
figures AS (
    SELECT 'cost_per_vehicle' AS kpi, quarter, count(vehicle_id) AS basis,
           cost / nullif(basis, 0) AS value
    FROM quarters LEFT JOIN vehicles ON quarter BETWEEN warranty_start_date AND warranty_end_date
    GROUP BY quarter, cost
    UNION ALL SELECT 'service_score', quarter, rated, service FROM quarters
    UNION ALL SELECT 'precision', {_truncate_to_quarter("scored_at")}, count(*), avg(positive::INT)
              FROM {_LABELLED_SCORES} WHERE risk_score >= 0.5 GROUP BY 2
    UNION ALL SELECT 'mape', quarter, count(*), avg(miss) FROM points WHERE miss <= 500 GROUP BY 2
    UNION ALL SELECT 'prevention_rate', quarter, reached_vehicles, prevention_rate
              FROM ({_build_prevention_query(_truncate_to_quarter("scored_at"))})),
report AS (
    SELECT quarter, kpi, coalesce(basis, 0) AS basis, value
    FROM (
        SELECT quarter, unnest(
            ['cost_per_vehicle', 'service_score', 'precision', 'mape', 'prevention_rate']) AS kpi
        FROM quarters)
    LEFT JOIN figures USING (quarter, kpi))
SELECT now.*, past.value AS year_earlier, now.value - past.value AS change
FROM report now
LEFT JOIN report past ON past.kpi = now.kpi AND past.quarter = now.quarter - INTERVAL 1 YEAR
"""
