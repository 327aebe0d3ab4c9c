-- Row counts and sums of the four reports of `silver`, which the caller defines.
WITH report_rows AS (
  SELECT CASE grouping(campaign_id, date)
           WHEN 1 THEN 'gold_campaign_summary'
           WHEN 2 THEN 'gold_daily_trend'
           ELSE 'gold_kpi_summary' END AS report,
         round(sum(exact_spend), 2) AS spend, sum(impressions) AS impressions,
         sum(clicks) AS clicks, sum(conversions) AS conversions
  FROM silver
  GROUP BY GROUPING SETS ((campaign_id, campaign_name, objective), (date), ())
  UNION ALL
  SELECT 'gold_non_performing_ads', exact_spend, impressions, clicks, conversions
  FROM silver
  WHERE is_non_performing
)
SELECT table_name, count(report) AS row_count, round(sum(spend), 2)::DOUBLE AS spend,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       sum(conversions)::BIGINT AS conversions
FROM (VALUES ('gold_campaign_summary'), ('gold_non_performing_ads'), ('gold_daily_trend'),
             ('gold_kpi_summary')) AS reports(table_name)
LEFT JOIN report_rows ON report = table_name
GROUP BY table_name
