WITH RECURSIVE cells AS (
  SELECT campaign_id, ad_name, sum(impressions) AS impressions, sum(clicks) AS clicks
  FROM ${landed_silver}
  WHERE campaign_id IS NOT NULL AND ad_name IS NOT NULL AND clicks BETWEEN 0 AND impressions
  GROUP BY ALL
), fitted AS (
  SELECT 0 AS iteration, campaign_id, ad_name, impressions, clicks, 1::DOUBLE AS lift FROM cells
  UNION ALL
  SELECT iteration + 1, campaign_id, ad_name, impressions, clicks,
         coalesce(sum(clicks) OVER creative / nullif(sum(impressions * base) OVER creative, 0), 0)
  FROM (
    SELECT *,
           coalesce(sum(clicks) OVER campaign / nullif(sum(impressions * lift) OVER campaign, 0), 0)
             AS base
    FROM fitted
    WHERE iteration < 10
    WINDOW campaign AS (PARTITION BY campaign_id)
  )
  WINDOW creative AS (PARTITION BY ad_name)
)
SELECT ad_name, count(*) AS campaigns, sum(impressions)::BIGINT AS impressions,
       sum(clicks)::BIGINT AS clicks, any_value(lift) AS lift
FROM fitted
WHERE iteration = 10
GROUP BY ad_name
