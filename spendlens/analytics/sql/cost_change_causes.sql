WITH weeks AS (
  SELECT campaign_id, date_trunc('week', date)::DATE AS week_start,
         round(sum(exact_spend), 2)::DOUBLE AS spend, sum(impressions)::BIGINT AS impressions,
         sum(clicks)::BIGINT AS clicks, sum(conversions)::BIGINT AS conversions
  FROM ${landed_silver}
  WHERE date IS NOT NULL
  GROUP BY campaign_id, week_start
), factors AS (
  SELECT campaign_id, week_start, spend / conversions AS cost, spend / impressions AS price,
         impressions / clicks AS per_click, clicks / conversions AS per_conversion
  FROM weeks
  WHERE spend > 0 AND clicks > 0 AND conversions > 0
)
SELECT a.campaign_id, a.week_start,
       a.cost AS cost_per_conversion, b.cost AS previous_cost_per_conversion,
       weight * ln(a.price / b.price) AS price_effect,
       weight * ln(a.per_click / b.per_click) AS click_rate_effect,
       weight * ln(a.per_conversion / b.per_conversion) AS conversion_rate_effect
FROM factors AS a
JOIN factors AS b
  ON a.campaign_id IS NOT DISTINCT FROM b.campaign_id AND a.week_start = b.week_start + 7,
LATERAL (
  SELECT if(abs(a.cost / b.cost - 1) < 1e-9, a.cost, (a.cost - b.cost) / ln(a.cost / b.cost))
) AS logarithmic_mean(weight)
