SELECT ad_id, campaign_name, spend, impressions, clicks, ctr, cpc, cpm, conversions,
       conversion_rate, is_non_performing
FROM ${landed_silver}
ORDER BY ad_id, date NULLS LAST
LIMIT 10
