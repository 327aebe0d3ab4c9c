WITH days AS (
  SELECT campaign_id, date, sum(exact_spend) AS spend, sum(exact_waste) AS waste,
         sum(impressions) AS impressions, sum(clicks) AS clicks, sum(conversions) AS conversions
  FROM ${landed_silver}
  WHERE date IS NOT NULL
  GROUP BY ALL
), calendar AS (
  SELECT campaign_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
  FROM days
  GROUP BY campaign_id
)
SELECT c.campaign_id, c.date,
       round(coalesce(d.spend, 0), 2)::DOUBLE AS spend,
       round(coalesce(sum(d.spend) OVER week, 0), 2)::DOUBLE AS spend_7d,
       coalesce(sum(conversions) OVER week, 0)::BIGINT AS conversions_7d,
       sum(clicks) OVER week / sum(impressions) OVER week * 100 AS ctr_7d,
       round(sum(d.spend) OVER so_far, 2)::DOUBLE AS cumulative_spend,
       round(sum(waste) OVER so_far, 2)::DOUBLE AS cumulative_wasted_spend
FROM calendar AS c
LEFT JOIN days AS d ON d.campaign_id IS NOT DISTINCT FROM c.campaign_id AND d.date = c.date
WINDOW week AS (PARTITION BY c.campaign_id ORDER BY c.date ROWS 6 PRECEDING),
       so_far AS (PARTITION BY c.campaign_id ORDER BY c.date)
