"""DuckDB SQL reference queries for the forecasting jobs with exactly defined results."""

from claimcast.plans.terms_sql import COMBINED_CHANNELS, build_cost_panel

MONTHLY_COST_PANEL = f"SELECT * FROM {build_cost_panel('claims')}"

# One row per observed or future month of each started warranty, with its claim count and cost.
_WARRANTY_MONTHS = f"""(
    WITH filed AS (
        SELECT claim_id, vehicle_id, claim_date, max(total_claim_cost_inr) AS amount
        FROM {COMBINED_CHANNELS} WHERE vehicle_id NOTNULL AND claim_date NOTNULL GROUP BY ALL),
    months AS (
        SELECT vehicle_id, model_variant, warranty_start_date AS started,
               unnest(generate_series(0, date_diff('month', started, warranty_end_date))) AS age,
               date_diff('month', started, (SELECT min(claim_date) FROM filed)) AS opening_age,
               date_diff('month', started, (SELECT max(claim_date) FROM filed)) AS cut_off_age
        FROM vehicles
        WHERE model_variant IS NOT NULL AND warranty_end_date >= warranty_start_date)
    SELECT m.vehicle_id, m.model_variant, age, opening_age, age <= cut_off_age AS seen,
           count(claim_date) AS claim_count, coalesce(sum(amount), 0) AS cost
    FROM months m LEFT JOIN filed c
      ON c.vehicle_id = m.vehicle_id AND date_diff('month', started, claim_date) = age
    WHERE cut_off_age >= 0 AND age >= opening_age
    GROUP BY ALL)"""

FIRST_CLAIM_SURVIVAL = f"""
WITH spans AS (
    SELECT model_variant, min(age) FILTER (claim_count > 0) AS first_age,
           CAST(coalesce(first_age, max(age)) AS INTEGER) AS exit_age
    FROM {_WARRANTY_MONTHS} WHERE seen AND opening_age <= 0 GROUP BY vehicle_id, model_variant),
ages AS (
    SELECT model_variant, age_months, count(*) AS at_risk,
           count(*) FILTER (first_age = age_months) AS first_claims,
           count(*) FILTER (first_age IS NULL AND exit_age = age_months) AS censored
    FROM (SELECT DISTINCT model_variant, exit_age AS age_months FROM spans)
    JOIN spans USING (model_variant)
    WHERE exit_age >= age_months GROUP BY ALL)
SELECT *, product(1 - first_claims / at_risk)
          OVER (PARTITION BY model_variant ORDER BY age_months) AS survival
FROM ages"""

WARRANTY_RESERVE = f"""
WITH priced AS (
    SELECT *, coalesce(avg(cost) FILTER (seen) OVER (PARTITION BY model_variant, age),
                       avg(cost) FILTER (seen) OVER (PARTITION BY model_variant)) AS price
    FROM {_WARRANTY_MONTHS})
SELECT model_variant, count(DISTINCT vehicle_id) FILTER (NOT seen) AS open_warranties,
       count(*) FILTER (seen) AS observed_months, sum(cost) AS observed_cost,
       count(*) FILTER (NOT seen) AS remaining_months,
       coalesce(sum(price) FILTER (NOT seen), 0) AS reserve
FROM priced GROUP BY model_variant"""
