SELECT date_trunc('hour', ingested_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS row_count,
       count(*) FILTER ((ingested_at AT TIME ZONE 'UTC')::DATE - date > 1) AS late_rows,
       count(*) FILTER (date IS NULL) AS undated_rows,
       count(*) - count(*) FILTER (isfinite(spend) AND spend > 0 AND impressions > 0)
         AS invalid_rows
FROM ad_days
GROUP BY hour_start
