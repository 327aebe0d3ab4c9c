WITH totals AS (
  SELECT campaign_id, count(DISTINCT ad_id) AS ads, count(DISTINCT ad_set_id) AS ad_sets,
         round(sum(exact_spend), 2)::DOUBLE AS spend, sum(impressions) AS impressions,
         sum(clicks) AS clicks, sum(conversions) AS conversions, sum(video_views) AS video_views,
         sum(impressions) FILTER (reach > 0) / sum(reach) FILTER (reach > 0) AS frequency
  FROM ${landed_silver}
  GROUP BY campaign_id
)
SELECT campaign_id, ads, ad_sets, spend,
       clicks / impressions * 100 AS ctr,
       if(clicks > 0, spend / clicks, NULL) AS cpc,
       spend / impressions * 1000 AS cpm,
       if(clicks > 0, conversions / clicks * 100, 0) AS conversion_rate,
       if(conversions > 0, spend / conversions, NULL) AS cost_per_conversion,
       video_views / impressions * 100 AS video_view_rate,
       frequency
FROM totals
