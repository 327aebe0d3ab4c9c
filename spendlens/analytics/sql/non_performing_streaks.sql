WITH days AS (
  SELECT *, max(date) OVER (PARTITION BY ad_id) AS latest_date,
         coalesce(lag(is_non_performing) OVER ad AND lag(date) OVER ad = date - 1, false)
           AS continues
  FROM ${landed_silver}
  WHERE date IS NOT NULL
  WINDOW ad AS (PARTITION BY ad_id ORDER BY date)
), flagged AS (
  SELECT *, max(if(continues, NULL, date)) OVER (PARTITION BY ad_id ORDER BY date) AS start_date
  FROM days
  WHERE is_non_performing
)
SELECT ad_id, start_date, max(date) AS end_date, count(*)::INT AS streak_days,
       round(sum(exact_spend), 2)::DOUBLE AS wasted_spend, bool_or(date = latest_date) AS is_open
FROM flagged
GROUP BY ad_id, start_date
