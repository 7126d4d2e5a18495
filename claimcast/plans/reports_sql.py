"""DuckDB reference queries for the jobs that report on stored runs."""

from claimcast.plans.terms_sql import (
    DATED_FORECASTS,
    FLEET_RUNS,
    LATEST_CLAIM_WINDOW,
    TYPED_SCORES,
    risk_band,
    finite,
)


def _extract_json_number(path: str, json_column: str = "document") -> str:
    value = finite(
        f"TRY_CAST(json_extract_string({json_column}, '$.{path}') AS DOUBLE)"
    )
    is_number = (
        f"json_type({json_column}, '$.{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    )
    return f"(CASE WHEN {is_number} THEN {value} END)"


def _confusion_matrix_rate(numerator: str, denominator: str) -> str:
    return f"(CASE WHEN has_matrix AND {denominator} > 0 THEN ({numerator}) / ({denominator}) END)"


_METRICS_DOCUMENTS = """(
    SELECT run_id, CASE WHEN json_valid(metrics_json) THEN
                       CASE WHEN json_type(metrics_json) = 'OBJECT' THEN metrics_json END
                   END AS document
    FROM model_runs)"""
_CONFUSION_MATRIX_PATH = "claim_prediction.confusion_matrix"

RUN_METRICS = f"""
WITH counts AS (
    SELECT *, {_extract_json_number(f"{_CONFUSION_MATRIX_PATH}[0][0]")} AS tn, {_extract_json_number(f"{_CONFUSION_MATRIX_PATH}[0][1]")} AS fp,
           {_extract_json_number(f"{_CONFUSION_MATRIX_PATH}[1][0]")} AS fn, {_extract_json_number(f"{_CONFUSION_MATRIX_PATH}[1][1]")} AS tp,
           json_array_length(document, ['$.{_CONFUSION_MATRIX_PATH}', '$.{_CONFUSION_MATRIX_PATH}[0]', '$.{_CONFUSION_MATRIX_PATH}[1]'])
               = [2, 2, 2] AND tn + fp + fn + tp IS NOT NULL AS has_matrix
    FROM {_METRICS_DOCUMENTS})
SELECT run_id, document IS NOT NULL AS readable,
       CASE WHEN json_exists(document, '$.claim_prediction.auc')
            THEN {_extract_json_number("claim_prediction.auc")}
            ELSE {_extract_json_number("claim_prediction.auc_roc")} END AS auc,
       {_extract_json_number("claim_prediction.precision")} AS "precision",
       {_extract_json_number("claim_prediction.recall")} AS recall,
       {_extract_json_number("claim_prediction.f1")} AS f1,
       {_extract_json_number("claim_prediction.cv_best_auc")} AS cv_best_auc,
       coalesce({_extract_json_number("claim_prediction.accuracy")}, {_confusion_matrix_rate("tn + tp", "tn + fp + fn + tp")})
           AS accuracy,
       {_confusion_matrix_rate("tp", "tp + fn")} AS sensitivity,
       {_confusion_matrix_rate("tn", "tn + fp")} AS specificity,
       {_confusion_matrix_rate("fp", "tn + fp")} AS false_positive_rate,
       {_confusion_matrix_rate("fn", "tp + fn")} AS false_negative_rate,
       {_extract_json_number("cost_forecasting.rmse")} AS rmse,
       {_extract_json_number("cost_forecasting.mae")} AS mae,
       {_extract_json_number("cost_forecasting.mape")} AS mape
FROM counts
"""

VARIANT_METRICS = f"""
SELECT run_id, entry.key AS model_variant,
       {_extract_json_number("stationarity.adf_stat", "entry.value")} AS adf_stat,
       {_extract_json_number("stationarity.adf_pvalue", "entry.value")} AS adf_pvalue,
       {_extract_json_number("backtest.rmse", "entry.value")} AS rmse,
       {_extract_json_number("backtest.mae", "entry.value")} AS mae,
       {_extract_json_number("backtest.mape", "entry.value")} AS mape
FROM {_METRICS_DOCUMENTS}, LATERAL json_each(document, '$.cost_forecasting.by_variant') entry
WHERE json_type(document, '$.cost_forecasting.by_variant') = 'OBJECT'
"""

VEHICLE_RANKS = f"""
SELECT run_id, vehicle_id, model_variant, risk_score,
       row_number() OVER (PARTITION BY run_id ORDER BY risk_score DESC, vehicle_id) AS risk_rank
FROM (
    SELECT * FROM {TYPED_SCORES} WHERE vehicle_id IS NOT NULL AND risk_score IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, vehicle_id ORDER BY risk_score DESC, model_variant NULLS LAST) = 1)
"""

TOP_VEHICLES = f"""
SELECT run_id,
       CAST(row_number() OVER (
           PARTITION BY run_id ORDER BY risk_score DESC NULLS LAST, vehicle_id, model_variant)
           AS INTEGER) AS "position",
       vehicle_id, model_variant, risk_score
FROM {TYPED_SCORES} QUALIFY "position" <= 10
"""

BAND_DISTRIBUTION = f"""
SELECT run_id, band, count(*) FILTER ({risk_band("risk_score")} = band) AS vehicles,
       100 * vehicles / nullif(count(risk_score), 0) AS share_pct
FROM (SELECT *, unnest(['high', 'medium', 'low']) AS band FROM {TYPED_SCORES})
GROUP BY run_id, band
"""

TOP_FACTORS = f"""
WITH placed AS (
    SELECT *, sum(importance) OVER (PARTITION BY run_id) AS total,
           row_number() OVER (PARTITION BY run_id ORDER BY importance DESC NULLS LAST, feature)
               AS place
    FROM (SELECT run_id, feature, {finite("importance")} AS importance FROM past_importances))
SELECT run_id, CAST(place AS INTEGER) AS "position", feature, importance,
       CASE WHEN total > 0 THEN 100 * importance / total ELSE 0 END AS importance_pct,
       CASE WHEN place > 5 THEN NULL WHEN top_five > 0 THEN 100 * importance / top_five ELSE 0 END
           AS top5_pct
FROM (SELECT *, sum(importance) FILTER (place <= 5) OVER (PARTITION BY run_id) AS top_five
      FROM placed)
WHERE place <= 15
"""

TRIAGE_QUEUES = f"""
WITH visits AS (
    SELECT vehicle_id, dealer_id, claim_date FROM claims
    WHERE claim_date IS NOT NULL AND dealer_id IS NOT NULL
    QUALIFY row_number() OVER ({LATEST_CLAIM_WINDOW}) = 1)
SELECT run_id, vehicle_id, risk_score, dealer_id, dealer_name, claim_date AS last_claim_date,
       row_number() OVER (PARTITION BY run_id, dealer_id ORDER BY risk_rank) AS queue_position
FROM ({VEHICLE_RANKS}) LEFT JOIN visits USING (vehicle_id) LEFT JOIN dealers USING (dealer_id)
WHERE run_id IN {FLEET_RUNS} AND risk_score > 0.7
"""

_REPORTED_ROWS = f"""(
    SELECT * FROM {DATED_FORECASTS}
    QUALIFY dense_rank() OVER (PARTITION BY run_id ORDER BY month) <= 12)"""
_MONTHLY_TOTALS = f"""(
    SELECT run_id, month, round(sum(forecast), 2) AS cost FROM {_REPORTED_ROWS} GROUP BY ALL)"""

MONTHLY_TREND = f"""
SELECT run_id, month, strftime(month, '%b %Y') AS month_label, cost AS total_cost,
       round(cost - lag(cost) OVER (PARTITION BY run_id ORDER BY month), 2) AS delta,
       CASE sign(delta) WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'flat' END AS trend
FROM {_MONTHLY_TOTALS}
"""

FORECAST_SUMMARY = f"""
SELECT run_id, CAST(count(*) AS INTEGER) AS months, sum(cost) AS total_cost, avg(cost) AS mean_cost,
       CASE WHEN count(DISTINCT cost) = 1 THEN 0 ELSE stddev_samp(cost) END AS std_cost,
       first(month ORDER BY cost DESC, month) AS peak_month, max(cost) AS peak_cost,
       first(month ORDER BY cost, month) AS low_month, min(cost) AS low_cost
FROM {_MONTHLY_TOTALS} GROUP BY run_id
"""

PROJECTED_COSTS = f"""
SELECT *, projected_cost / 100000 AS projected_lakhs,
       100 * projected_cost / nullif(round(sum(projected_cost) OVER (PARTITION BY run_id), 2), 0)
           AS share_pct,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY projected_cost DESC, model_variant)
            AS INTEGER) AS cost_rank
FROM (
    SELECT run_id, model_variant, round(sum(forecast), 2) AS projected_cost
    FROM {_REPORTED_ROWS} WHERE model_variant IS NOT NULL GROUP BY ALL)
"""

REPORT_HEADLINES = f"""
WITH gaps AS (
    SELECT run_id, list_filter([
        CASE WHEN metrics_json IS NULL THEN 'metrics' END,
        CASE WHEN run_id NOT IN (SELECT run_id FROM past_scores) THEN 'scores' END,
        CASE WHEN run_id NOT IN (SELECT run_id FROM past_forecasts) THEN 'forecast' END,
        CASE WHEN run_id NOT IN (SELECT run_id FROM past_importances) THEN 'importance' END
    ], lambda kind: kind IS NOT NULL) AS missing_inputs
    FROM model_runs),
scored AS (
    SELECT run_id, count(*) AS records, count(DISTINCT vehicle_id) AS vehicles,
           count(*) FILTER (risk_score > 0.7) AS high_risk,
           count(*) FILTER (risk_score BETWEEN 0.3 AND 0.7) AS medium_risk,
           count(*) FILTER (risk_score < 0.3) AS low_risk
    FROM {TYPED_SCORES} GROUP BY run_id),
leaders AS (
    SELECT run_id, first(feature ORDER BY importance DESC, feature) AS top_feature
    FROM past_importances WHERE feature IS NOT NULL AND isfinite(importance) GROUP BY run_id),
totals AS (SELECT run_id, sum(forecast) AS forecast_total FROM {_REPORTED_ROWS} GROUP BY run_id),
figures AS (
    SELECT scored.*, auc, accuracy, mape, top_feature, forecast_total
    FROM scored JOIN gaps USING (run_id) JOIN ({RUN_METRICS}) USING (run_id)
    LEFT JOIN leaders USING (run_id) LEFT JOIN totals USING (run_id)
    WHERE len(missing_inputs) = 0)
SELECT * FROM gaps LEFT JOIN figures USING (run_id)
"""
