WITH bronze AS (
  SELECT *, max(ingested_at) OVER (PARTITION BY ad_id, date) AS last_seen_at FROM ad_days
), records AS ${ranked_bronze}
SELECT ad_id, date, min(ingested_at) AS raised_at, last_seen_at, max(spend) AS peak_spend,
       if(min(version_rank) = 1, 'open', 'withdrawn') AS alert_state
FROM ${cleaned_records}
WHERE is_non_performing
GROUP BY ad_id, date, last_seen_at
