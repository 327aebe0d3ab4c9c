WITH keyed AS (SELECT *, date AS report_key FROM ${landed_silver})
SELECT report_key AS date, spend AS daily_spend, impressions AS daily_impressions,
       clicks AS daily_clicks, conversions AS daily_conversions, mean_ctr AS avg_ctr,
       TIMESTAMPTZ '2025-04-02 00:30:00+00' AS updated_at
FROM ${report_figures}
ORDER BY date NULLS FIRST
