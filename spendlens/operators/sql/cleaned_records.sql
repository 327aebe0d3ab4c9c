-- The valid rows of `records`, which the caller defines, with filled counters, KPIs and flag.
-- Doubles go through text so that their shortest decimal form is what gets rounded and summed.
WITH filled AS (
  SELECT * REPLACE (coalesce(clicks, 0) AS clicks, coalesce(conversions, 0) AS conversions,
                    coalesce(reach, 0) AS reach, coalesce(video_views, 0) AS video_views)
  FROM records
  WHERE isfinite(spend) AND spend > 0 AND impressions > 0
), measured AS (
  SELECT *,
         round((clicks / impressions * 100)::VARCHAR::DECIMAL(38, 22), 4)::DOUBLE AS ctr,
         CASE WHEN clicks > 0
              THEN round((spend / clicks)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE END AS cpc,
         round((spend / impressions * 1000)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS cpm,
         CASE WHEN clicks > 0
              THEN round((conversions / clicks * 100)::VARCHAR::DECIMAL(38, 22), 4)::DOUBLE
              ELSE 0 END AS conversion_rate,
         CASE WHEN conversions > 0
              THEN round((spend / conversions)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
              END AS cost_per_conversion
  FROM filled
)
SELECT *,
       ctr < 0.5 AND conversions = 0 AND spend > 50 AS is_non_performing,
       spend::VARCHAR::DECIMAL(38, 18) AS exact_spend,
       if(is_non_performing, exact_spend, 0) AS exact_waste
FROM measured
