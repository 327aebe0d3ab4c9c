WITH checked AS (
  SELECT campaign_id, ad_id, exact_spend,
         count(*) OVER (PARTITION BY campaign_id) AS campaign_rows,
         clicks < 0 OR conversions < 0 OR reach < 0 OR video_views < 0 AS negative_counter,
         clicks > impressions AS clicks_above_impressions,
         conversions > clicks AS conversions_above_clicks,
         reach > impressions AS reach_above_impressions,
         video_views > impressions AS video_views_above_impressions
  FROM ${landed_silver}
)
SELECT campaign_id, rule_name, count(*) AS violating_rows, count(DISTINCT ad_id) AS ads,
       round(sum(exact_spend), 2)::DOUBLE AS spend, count(*) / campaign_rows AS row_share
FROM checked UNPIVOT (broken FOR rule_name IN (COLUMNS('negative|above')))
WHERE broken
GROUP BY campaign_id, rule_name, campaign_rows
