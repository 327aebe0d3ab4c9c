WITH ads AS (
  SELECT ad_id, count(*) AS day_count,
         list(clicks ORDER BY date) AS daily_clicks,
         list(impressions ORDER BY date) AS daily_impressions,
         if(min(ctr) = max(ctr), 0, regr_slope(ctr, date - DATE '2025-01-01')) AS ctr_slope
  FROM ${landed_silver}
  WHERE date IS NOT NULL
  GROUP BY ad_id
  HAVING count(*) >= 14
), ends AS (
  SELECT *,
         list_sum(daily_clicks[:7]) AS early_clicks, list_sum(daily_impressions[:7]) AS early_shown,
         list_sum(daily_clicks[-7:]) AS late_clicks, list_sum(daily_impressions[-7:]) AS late_shown
  FROM ads
)
SELECT ad_id, day_count, early_clicks / early_shown * 100 AS early_ctr,
       late_clicks / late_shown * 100 AS late_ctr, ctr_slope,
       early_clicks > 0 AND 10 * late_clicks * early_shown < 7 * early_clicks * late_shown
         AS is_fatigued
FROM ends
