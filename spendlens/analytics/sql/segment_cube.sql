SELECT grouping(objective, ad_set_name, ad_name)::INT AS rolled_up,
       objective, ad_set_name, ad_name, count(DISTINCT ad_id) AS ads,
       round(sum(exact_spend), 2)::DOUBLE AS spend, sum(conversions)::BIGINT AS conversions,
       round(sum(exact_waste), 2)::DOUBLE AS wasted_spend,
       sum(clicks) / sum(impressions) * 100 AS ctr
FROM ${landed_silver}
GROUP BY CUBE (objective, ad_set_name, ad_name)
HAVING count(*) > 0
