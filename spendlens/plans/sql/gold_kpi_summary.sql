WITH keyed AS (SELECT *, 'all' AS report_key FROM ${landed_silver})
SELECT spend AS total_spend, impressions AS total_impressions, clicks AS total_clicks,
       conversions AS total_conversions,
       mean_ctr AS overall_ctr, mean_cpc AS overall_cpc, mean_cpm AS overall_cpm,
       coalesce(campaigns, 0) AS total_campaigns, coalesce(ad_days, 0) AS total_ads,
       flagged AS total_non_performing_ads, waste AS total_wasted_spend,
       TIMESTAMPTZ '2025-04-02 00:30:00+00' AS updated_at
FROM (SELECT 'all' AS report_key)
LEFT JOIN ${report_figures} USING (report_key)
