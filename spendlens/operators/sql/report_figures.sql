-- The figures of the gold reports for each `report_key` of `keyed`, which the caller defines.
-- A mean is worked out in whole last-place units, rounding half away from zero.
WITH sums AS (
  SELECT report_key,
         round(sum(exact_spend), 2)::DOUBLE AS spend,
         round(sum(exact_waste), 2)::DOUBLE AS waste,
         sum(impressions)::BIGINT AS impressions,
         sum(clicks)::BIGINT AS clicks,
         sum(conversions)::BIGINT AS conversions,
         count(*) AS ad_days,
         count(*) FILTER (is_non_performing) AS flagged,
         count(DISTINCT campaign_id) AS campaigns,
         nullif(count(cpc), 0) AS clicked,
         sum(round(ctr * 10000)::HUGEINT) AS ctr_units,
         sum(round(cpc * 100)::HUGEINT) AS cpc_units,
         sum(round(cpm * 100)::HUGEINT) AS cpm_units,
         sum(round(conversion_rate * 10000)::HUGEINT) AS rate_units
  FROM keyed
  GROUP BY report_key
)
SELECT *,
       sign(ctr_units) * ((2 * abs(ctr_units) + ad_days) // (2 * ad_days)) / 10000 AS mean_ctr,
       ((2 * cpc_units + clicked) // (2 * clicked)) / 100 AS mean_cpc,
       ((2 * cpm_units + ad_days) // (2 * ad_days)) / 100 AS mean_cpm,
       sign(rate_units) * ((2 * abs(rate_units) + ad_days) // (2 * ad_days)) / 10000 AS mean_rate
FROM sums
