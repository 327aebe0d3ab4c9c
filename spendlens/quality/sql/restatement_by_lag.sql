WITH first_silver AS (
  WITH bronze AS (
    FROM ad_days QUALIFY ingested_at = min(ingested_at) OVER (PARTITION BY ad_id, date)
  )
  SELECT ad_id, date, ingested_at, raw.spend, raw.conversions,
         coalesce(is_non_performing, false) AS flagged
  FROM ${ranked_bronze} AS raw
  LEFT JOIN ${silver_of_bronze} USING (ad_id, date)
  WHERE version_rank = 1
), current_silver AS (
  SELECT ad_id, date, ingested_at, raw.spend, raw.conversions,
         coalesce(is_non_performing, false) AS flagged
  FROM ${current_versions} AS raw
  LEFT JOIN ${landed_silver} USING (ad_id, date)
)
SELECT ((c.ingested_at AT TIME ZONE 'UTC')::DATE - date)::INT AS lag_days,
       count(*) AS ad_day_count,
       count(*) FILTER (c.ingested_at <> f.ingested_at) AS restated,
       round(sum(if(isfinite(c.spend), c.spend, 0)::VARCHAR::DECIMAL(37, 18)
                 - if(isfinite(f.spend), f.spend, 0)::VARCHAR::DECIMAL(37, 18)), 2)::DOUBLE
         AS spend_change,
       (sum(coalesce(c.conversions, 0)) - sum(coalesce(f.conversions, 0)))::BIGINT
         AS conversions_change,
       count(*) FILTER (c.flagged AND NOT f.flagged) AS flags_raised,
       count(*) FILTER (f.flagged AND NOT c.flagged) AS flags_cleared
FROM current_silver AS c
JOIN first_silver AS f USING (ad_id, date)
GROUP BY lag_days
