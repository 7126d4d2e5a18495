"""DuckDB reference queries for the claim history jobs."""

from claimcast.plans.terms_sql import (
    COST,
    DISTINCT_CLAIMS,
    LATEST_CLAIM_WINDOW,
    with_labels,
    within_horizon,
    whole_days,
)

NEXT_CLAIM_LABELS = f"""
SELECT claim_id, vehicle_id, claim_date, next_claim_date, label AS target_claim_next_3m
FROM {with_labels("claims")}
"""

CENSORED_LABELS = f"""
SELECT claim_id, vehicle_id,
       CASE WHEN label = 1 THEN 1 WHEN NOT {within_horizon("claim_date", "cut_off")} THEN 0 END AS label,
       {whole_days("claim_date", "coalesce(next_claim_date, cut_off)")} AS days_observed
FROM (SELECT *, max(claim_date) OVER () AS cut_off FROM {with_labels(DISTINCT_CLAIMS)})
WHERE vehicle_id IS NOT NULL AND claim_date IS NOT NULL
"""

CLASS_BALANCE = f"""
SELECT count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       avg(label) AS positive_rate, negatives / greatest(positives, 1) AS positive_weight
FROM {with_labels("claims")}
"""

LATEST_CLAIMS = f"""
SELECT vehicle_id, claim_id, claim_date, model_variant, dealer_id, component_id,
       count(*) OVER (PARTITION BY vehicle_id) AS claim_rows
FROM claims WHERE vehicle_id IS NOT NULL
QUALIFY row_number() OVER ({LATEST_CLAIM_WINDOW}) = 1
"""

REPEAT_CLAIMS = f"""
WITH linked AS (
    SELECT claim_id, lag(claim_id) OVER history AS previous_claim_id,
           {whole_days("lag(claim_date) OVER history", "claim_date")} AS days_since
    FROM {DISTINCT_CLAIMS}
    WHERE vehicle_id IS NOT NULL AND component_id IS NOT NULL AND claim_date IS NOT NULL
    WINDOW history AS (PARTITION BY vehicle_id, component_id ORDER BY claim_date, claim_id))
SELECT claim_id, previous_claim_id, days_since, coalesce(days_since <= 90, false) AS is_repeat
FROM {DISTINCT_CLAIMS} LEFT JOIN linked USING (claim_id)
"""

CLAIM_CHAINS = f"""
WITH marked AS (
    SELECT *, NOT {within_horizon("lag(claim_date) OVER history", "claim_date")} AS starts_chain
    FROM {DISTINCT_CLAIMS} WHERE vehicle_id IS NOT NULL AND claim_date IS NOT NULL
    WINDOW history AS (PARTITION BY vehicle_id ORDER BY claim_date, claim_id)),
chained AS (
    SELECT *, count(*) FILTER (starts_chain) OVER (
        PARTITION BY vehicle_id ORDER BY claim_date, claim_id) AS chain_number
    FROM marked)
SELECT first(claim_id ORDER BY claim_date, claim_id) AS first_claim_id, vehicle_id,
       min(claim_date) AS started, max(claim_date) AS ended, count(*) AS claim_count,
       count(DISTINCT component_id) AS components, coalesce(sum({COST}), 0) AS total_cost
FROM chained GROUP BY vehicle_id, chain_number HAVING count(*) > 1
"""
