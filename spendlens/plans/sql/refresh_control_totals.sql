-- Row counts and sums of the six tables made from `bronze`, which the caller defines.
WITH silver AS ${silver_of_bronze}
SELECT 'bronze_ads' AS table_name, count(*) AS row_count,
       round(sum(if(isfinite(spend), spend, NULL)::VARCHAR::DECIMAL(38, 18)), 2)::DOUBLE AS spend,
       sum(impressions)::BIGINT AS impressions
FROM bronze
UNION ALL
SELECT 'silver_ads', count(*), round(sum(exact_spend), 2)::DOUBLE, sum(impressions)::BIGINT
FROM silver
UNION ALL
SELECT table_name, row_count, spend, impressions FROM ${report_control_totals}
