"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from claimcast.plans.terms_sql import (
    COST,
    DISTINCT_CLAIMS,
    IS_OUTLIER,
    LATEST_CHANGES,
    LATEST_CLAIM_WINDOW,
    LOWER_FENCE,
    TYPED_SHEET,
    UPPER_FENCE,
    with_labels,
    month,
)

CLASSIFIED_SHEET_ROWS = f"""
SELECT claim_id, vehicle_id, model_variant, claim_date, total_claim_cost_inr,
       CASE WHEN vehicle_id IS NULL THEN 'no_vehicle'
            WHEN claim_date IS NULL THEN 'no_date' ELSE 'accepted' END AS status
FROM {TYPED_SHEET}
"""

CURRENT_CLAIMS = f"""
SELECT claim_id, change_id, vehicle_id, claim_date, {COST} AS total_claim_cost_inr, remarks,
       changes_seen
FROM {LATEST_CHANGES}
JOIN (SELECT claim_id, count(DISTINCT change_id) AS changes_seen FROM claim_feed GROUP BY ALL)
    USING (claim_id)
WHERE change_kind <> 'withdraw'
"""

MONTHLY_TOTALS = f"""
SELECT model_variant, {month("claim_date")} AS month, count(*) AS claim_count,
       sum({COST}) AS cost, max({COST}) AS max_cost
FROM {DISTINCT_CLAIMS}
WHERE model_variant IS NOT NULL AND claim_date IS NOT NULL AND {COST} IS NOT NULL
GROUP BY ALL
"""

LATEST_CLAIMS = f"""
SELECT vehicle_id, claim_id, claim_date, model_variant, dealer_id,
       min(claim_date) OVER (PARTITION BY vehicle_id) AS first_claim_date
FROM claims WHERE vehicle_id IS NOT NULL
QUALIFY row_number() OVER ({LATEST_CLAIM_WINDOW}) = 1
"""

CURRENT_LABELS = f"""
SELECT claim_id, vehicle_id, next_claim_id, next_claim_date, label
FROM {with_labels(DISTINCT_CLAIMS)} WHERE vehicle_id IS NOT NULL AND claim_date IS NOT NULL
"""

COST_ALERTS = f"""
SELECT *, CASE side WHEN 'low' THEN {LOWER_FENCE} ELSE {UPPER_FENCE} END AS fence
FROM (
    SELECT DISTINCT change_id, claim_id, received_at, total_claim_cost_inr,
           CASE WHEN {COST} < {LOWER_FENCE} THEN 'low' ELSE 'high' END AS side
    FROM claim_feed WHERE change_kind <> 'withdraw' AND {IS_OUTLIER})
"""
