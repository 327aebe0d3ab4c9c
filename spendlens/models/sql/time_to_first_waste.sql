WITH ads AS (
  SELECT objective, min(date) = min(min(date)) OVER () AS already_running,
         bool_or(is_non_performing) AS was_flagged,
         (coalesce(min(date) FILTER (is_non_performing), max(date)) - min(date))::INT AS exit_age
  FROM ${landed_silver}
  WHERE date IS NOT NULL
  GROUP BY objective, ad_id
), ages AS (
  SELECT exits.objective, exits.already_running, age_days, count(*) AS ads_at_risk,
         count(*) FILTER (was_flagged AND exit_age = age_days) AS newly_flagged
  FROM (SELECT DISTINCT objective, already_running, exit_age AS age_days FROM ads) AS exits
  JOIN ads ON ads.objective IS NOT DISTINCT FROM exits.objective
          AND ads.already_running = exits.already_running AND exit_age >= age_days
  GROUP BY exits.objective, exits.already_running, age_days
)
SELECT *,
       product(1 - newly_flagged / ads_at_risk)
         OVER (PARTITION BY objective, already_running ORDER BY age_days) AS unflagged_share
FROM ages
