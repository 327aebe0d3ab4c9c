WITH ads AS (
  SELECT ad_id,
         first(campaign_id ORDER BY date DESC NULLS LAST) AS campaign_id,
         first(status ORDER BY date DESC NULLS LAST) AS status,
         min(date) AS first_date, max(date) AS last_date, count(*) AS day_count,
         count(*) FILTER (is_non_performing) AS flagged_days,
         round(sum(exact_spend), 2)::DOUBLE AS spend, sum(impressions)::BIGINT AS impressions,
         sum(clicks)::BIGINT AS clicks, sum(conversions)::BIGINT AS conversions,
         round(sum(exact_waste), 2)::DOUBLE AS wasted_spend
  FROM ${landed_silver}
  GROUP BY ad_id
)
SELECT *,
       round((clicks / impressions * 100)::VARCHAR::DECIMAL(38, 22), 4)::DOUBLE AS ctr,
       ctr < 0.5 AND conversions = 0 AND spend > 50 AS lifetime_non_performing
FROM ads
