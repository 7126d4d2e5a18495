"""DuckDB SQL reference queries for the exploratory analysis jobs."""

from claimcast.plans.terms_sql import (
    COST,
    DISTINCT_CLAIMS,
    IS_OUTLIER,
    finite,
    with_labels,
    month,
)

_TOTAL_ROW_COUNT = "(SELECT nullif(count(*), 0) FROM claims)"

OVERVIEW = f"""
SELECT count(*) AS claim_rows, count(DISTINCT vehicle_id) AS vehicles,
       claim_rows / nullif(vehicles, 0) AS claims_per_vehicle,
       100 * count(*) FILTER (lower(trim(repeat_claim_flag, ' ')) IN ('y', 'yes', '1', 'true'))
           / nullif(claim_rows, 0) AS repeat_rate_pct,
       100 * count(*) FILTER (is_outlier) / nullif(count({COST}), 0) AS outlier_pct,
       min(claim_date) AS first_claim, max(claim_date) AS last_claim
FROM (SELECT *, {IS_OUTLIER} AS is_outlier FROM claims)
"""

VARIANT_CLAIM_RATES = """
SELECT *, CAST(row_number() OVER (ORDER BY claims_per_vehicle DESC, model_variant) AS INTEGER)
           AS intensity_rank
FROM (
    SELECT model_variant, count(*) AS claim_rows, count(DISTINCT vehicle_id) AS vehicles,
           claim_rows / vehicles AS claims_per_vehicle
    FROM claims WHERE model_variant IS NOT NULL AND vehicle_id IS NOT NULL GROUP BY model_variant)
"""

SUBSYSTEM_VOLUMES = f"""
SELECT subsystem, count(*) AS claim_rows, 100 * count(*) / {_TOTAL_ROW_COUNT} AS share_pct,
       coalesce(sum({COST}), 0) AS total_cost,
       CAST(row_number() OVER (ORDER BY count(*) DESC, subsystem) AS INTEGER) AS volume_rank
FROM claims WHERE subsystem IS NOT NULL GROUP BY subsystem
"""

SEASON_SHARES = f"""
WITH seasons AS (
    SELECT unnest(['spring', 'summer', 'monsoon', 'autumn', 'winter', 'other']) AS season),
named AS (
    SELECT claim_id, coalesce(seasons.season, 'other') AS season
    FROM claims LEFT JOIN seasons ON lower(claims.season) = seasons.season)
SELECT season, count(claim_id) AS claim_rows, 100 * count(claim_id) / {_TOTAL_ROW_COUNT} AS share_pct
FROM seasons LEFT JOIN named USING (season) GROUP BY season
"""

ZONE_VOLUMES = f"""
SELECT zone, count(*) AS claim_rows, count(DISTINCT vehicle_id) AS vehicles,
       100 * count(*) / {_TOTAL_ROW_COUNT} AS share_pct,
       CAST(row_number() OVER (ORDER BY count(*) DESC, zone) AS INTEGER) AS volume_rank,
       first(city ORDER BY city_rows DESC, city) FILTER (city IS NOT NULL) AS top_city
FROM (SELECT *, count(*) OVER (PARTITION BY zone, city) AS city_rows FROM claims)
WHERE zone IS NOT NULL GROUP BY zone
"""

ROOT_CAUSES = f"""
SELECT model_variant,
       CAST(row_number() OVER (
           PARTITION BY model_variant ORDER BY claim_count DESC, component_id, failure_mode)
           AS INTEGER) AS cause_rank,
       component_id, failure_mode, claim_count, total_cost,
       100 * claim_count / sum(claim_count) OVER (PARTITION BY model_variant) AS share_pct,
       share_pct / 100 * sum(claim_count) OVER ()
           / sum(claim_count) OVER (PARTITION BY component_id, failure_mode) AS lift
FROM (
    SELECT model_variant, component_id, failure_mode, count(*) AS claim_count,
           coalesce(sum({COST}), 0) AS total_cost
    FROM {DISTINCT_CLAIMS}
    WHERE model_variant IS NOT NULL AND component_id IS NOT NULL AND failure_mode IS NOT NULL
    GROUP BY ALL)
QUALIFY cause_rank <= 5
"""

DEALER_SCORECARD = f"""
SELECT dealer_id, dealers.dealer_name, count(claim_id) AS claim_count,
       median({finite("repair_duration_days")}) AS median_repair_days, avg({COST}) AS mean_cost,
       count(*) FILTER (label = 1) AS comebacks,
       100 * comebacks / nullif(claim_count, 0) AS comeback_pct
FROM dealers LEFT JOIN {with_labels(DISTINCT_CLAIMS)} USING (dealer_id)
GROUP BY 1, 2
"""

SERVICE_LOAD = f"""
WITH kept AS (
    SELECT *, {month("claim_date")} AS month FROM {DISTINCT_CLAIMS}
    WHERE zone IS NOT NULL AND claim_date IS NOT NULL),
loads AS (
    SELECT zone, month, count(*) AS claim_count,
           coalesce(sum({finite("repair_duration_days")}), 0) AS repair_days,
           count(DISTINCT dealer_id) AS active_dealers
    FROM kept GROUP BY ALL),
capacities AS (
    SELECT zone, month, coalesce(sum({finite("service_capacity_score")}), 0) AS capacity
    FROM (SELECT DISTINCT zone, month, dealer_id FROM kept) LEFT JOIN dealers USING (dealer_id)
    GROUP BY ALL)
SELECT *, CASE WHEN capacity > 0 THEN claim_count / capacity END AS claims_per_capacity
FROM loads JOIN capacities USING (zone, month)
"""

EARLY_FAILURES = f"""
SELECT component_id, component_name, count(km) AS failures,
       quantile_cont(km, 0.1) AS p10_km, median(km) AS median_km,
       100 * avg(CAST(km < {finite("expected_life_km")} AS INTEGER)) AS early_pct
FROM components LEFT JOIN (
    SELECT component_id, odometer_at_failure_km AS km FROM {DISTINCT_CLAIMS}
    WHERE isfinite(km) AND km > 0) USING (component_id)
GROUP BY ALL
"""

COST_ROLLUP = f"""
SELECT CAST(grouping(model_variant, zone, month) AS INTEGER) AS rolled_up,
       model_variant, zone, month, count(*) AS claim_rows,
       count(DISTINCT vehicle_id) AS vehicles, coalesce(sum({COST}), 0) AS total_cost
FROM (SELECT *, {month("claim_date")} AS month FROM claims)
GROUP BY CUBE (model_variant, zone, month) HAVING count(*) > 0
"""

EXACT_YEARLY_VEHICLES = """
SELECT model_variant, period, count(*) AS claim_rows, count(DISTINCT vehicle_id) AS vehicles
FROM (SELECT *, unnest([strftime(claim_date, '%Y'), 'all']) AS period FROM claims)
WHERE model_variant IS NOT NULL AND vehicle_id IS NOT NULL AND claim_date IS NOT NULL
GROUP BY ALL
"""
