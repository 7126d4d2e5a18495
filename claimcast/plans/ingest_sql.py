"""DuckDB SQL reference queries for the ingest jobs."""

from claimcast.plans.terms_sql import (
    CHANNEL_RECORDS,
    COST,
    DISTINCT_CLAIMS,
    LATEST_CHANGES,
    TYPED_SHEET,
    with_labels,
    build_cost_panel,
)
from claimcast.sources.schemas import CLAIMS

TYPED_CLAIM_SHEET = f"SELECT * FROM {TYPED_SHEET}"

MERGED_TABLE = f"""
SELECT {", ".join(CLAIMS.names)}
FROM {LATEST_CHANGES}
LEFT JOIN vehicles USING (vehicle_id)
LEFT JOIN components USING (component_id)
LEFT JOIN dealers USING (dealer_id)
WHERE change_kind <> 'withdraw'
"""

_CLAIMS_AFTER_UPSERT = f"""(
    SELECT *, 'kept' AS origin FROM {DISTINCT_CLAIMS}
    WHERE claim_id NOT IN (SELECT claim_id FROM claim_feed)
    UNION ALL
    SELECT *, CASE WHEN claim_id IN (SELECT claim_id FROM claims) THEN 'updated' ELSE 'inserted' END
    FROM ({MERGED_TABLE}))"""

UPSERTED_CLAIMS = f"""
SELECT claim_id, vehicle_id, claim_date, model_variant, subsystem, dealer_name,
       {COST} AS total_claim_cost_inr, origin
FROM {_CLAIMS_AFTER_UPSERT}
"""

REFRESHED_PANEL = f"""
SELECT model_variant, month, round(b.cost, 2) AS cost_before, round(a.cost, 2) AS cost_after
FROM {build_cost_panel(DISTINCT_CLAIMS)} b FULL JOIN {build_cost_panel(_CLAIMS_AFTER_UPSERT)} a USING (model_variant, month)
"""

FLIPPED_LABELS = f"""
SELECT claim_id, a.vehicle_id, b.label AS label_before, a.label AS label_after,
       a.origin <> 'kept' AS in_feed
FROM {with_labels(DISTINCT_CLAIMS)} b JOIN {with_labels(_CLAIMS_AFTER_UPSERT)} a USING (claim_id)
WHERE a.label <> b.label
"""

CONSOLIDATED_RECORDS = f"""
SELECT claim_id::TEXT AS claim_id, vehicle_id::TEXT AS vehicle_id, model_variant, claim_date,
       total_claim_cost_inr, claims_rows, sheet_rows, status
FROM {CHANNEL_RECORDS}
"""
