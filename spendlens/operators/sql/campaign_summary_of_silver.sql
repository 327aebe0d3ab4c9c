-- The campaign report of `silver`, which the caller defines, without its stamp.
WITH keyed AS (
  SELECT *, struct_pack(campaign_id, campaign_name, objective) AS report_key FROM silver
)
SELECT report_key.campaign_id AS campaign_id, report_key.campaign_name AS campaign_name,
       report_key.objective AS objective,
       spend AS total_spend, impressions AS total_impressions, clicks AS total_clicks,
       conversions AS total_conversions,
       mean_ctr AS avg_ctr, mean_cpc AS avg_cpc, mean_cpm AS avg_cpm,
       mean_rate AS avg_conversion_rate,
       ad_days AS total_ads, flagged AS non_performing_ads,
       round((spend * (flagged / ad_days))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
         AS wasted_spend_estimate
FROM ${report_figures}
