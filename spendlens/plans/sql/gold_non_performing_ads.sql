SELECT ad_id, campaign_name, ad_set_name, ad_name, status, spend, impressions, clicks, ctr, cpc,
       conversions, date
FROM ${landed_silver}
WHERE is_non_performing
ORDER BY spend DESC, ad_id, date NULLS LAST
