SELECT CASE grouping(campaign_id, ad_set_id, ad_id)
         WHEN 0 THEN 'ad' WHEN 1 THEN 'ad_set' WHEN 3 THEN 'campaign' ELSE 'total' END AS grain,
       campaign_id, ad_set_id, ad_id, count(DISTINCT ad_id) AS ads,
       round(sum(exact_spend), 2)::DOUBLE AS spend, sum(impressions)::BIGINT AS impressions,
       sum(clicks)::BIGINT AS clicks, sum(conversions)::BIGINT AS conversions,
       round(sum(exact_waste), 2)::DOUBLE AS wasted_spend
FROM ${landed_silver}
GROUP BY ROLLUP (campaign_id, ad_set_id, ad_id)
HAVING count(*) > 0
