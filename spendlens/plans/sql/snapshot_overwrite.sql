SELECT ad_id, campaign_name, spend, impressions, clicks, ctr, cpc, cpm, conversions,
       conversion_rate, is_non_performing
FROM ${pulled_silver}
