WITH landed AS (
  SELECT *, coalesce(date < DATE '2025-01-20', false) AS is_expired
  FROM (FROM ad_days UNION ALL FROM ${bronze_ingest})
), remaining AS (
  SELECT * EXCLUDE (is_expired) FROM landed WHERE NOT is_expired
), totals AS (
  WITH bronze AS (FROM remaining)
  FROM ${refresh_control_totals}
  UNION ALL
  SELECT 'bronze_archive', count(*),
         round(sum(if(isfinite(spend), spend, NULL)::VARCHAR::DECIMAL(38, 18)), 2)::DOUBLE,
         sum(impressions)::BIGINT
  FROM landed
  WHERE is_expired
), dates AS (
  WITH bronze AS (FROM remaining)
  SELECT if(is_expired, 'bronze_archive', 'bronze_ads') AS table_name, date FROM landed
  UNION ALL
  SELECT unnest(['silver_ads', 'gold_daily_trend',
                 if(is_non_performing, 'gold_non_performing_ads', NULL)]), date
  FROM ${silver_of_bronze}
)
SELECT table_name, coalesce(earlier.row_count, 0) AS rows_before,
       totals.row_count, totals.spend, totals.impressions,
       min(date) AS first_date, max(date) AS last_date
FROM totals
LEFT JOIN ${full_refresh} AS earlier USING (table_name)
LEFT JOIN dates USING (table_name)
GROUP BY ALL
