-- Finds each ad's pause date under every rule separately.
WITH days AS (
  SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS after_days FROM ${landed_silver} WHERE date IS NOT NULL
), triggers AS (
  SELECT *,
         after_days = count(*) FILTER (is_non_performing) OVER (
           PARTITION BY ad_id, after_days ORDER BY date - DATE '1970-01-01'
           RANGE BETWEEN after_days - 1 PRECEDING AND CURRENT ROW
         ) AS is_trigger
  FROM days
), paused AS (
  SELECT *, min(date) FILTER (is_trigger) OVER (PARTITION BY ad_id, after_days) AS pause_date
  FROM triggers
)
SELECT after_days, count(*) FILTER (date = pause_date) AS paused_ads,
       round(sum(if(date > pause_date, exact_spend, 0)), 2)::DOUBLE AS saved_spend,
       round(sum(if(date > pause_date, exact_waste, 0)), 2)::DOUBLE AS saved_waste,
       sum(if(date > pause_date, conversions, 0))::BIGINT AS lost_conversions
FROM paused
GROUP BY after_days
