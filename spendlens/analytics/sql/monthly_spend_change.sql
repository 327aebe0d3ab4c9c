WITH months AS (
  SELECT campaign_id, date_trunc('month', date)::DATE AS month_start,
         round(sum(exact_spend), 2) AS spend, sum(conversions)::BIGINT AS conversions,
         round(sum(exact_waste), 2) AS waste
  FROM ${landed_silver}
  WHERE date IS NOT NULL
  GROUP BY ALL
)
SELECT m.campaign_id, m.month_start, m.spend::DOUBLE AS spend, m.conversions,
       m.waste::DOUBLE AS wasted_spend, p.spend::DOUBLE AS previous_spend,
       p.waste::DOUBLE AS previous_wasted_spend,
       (m.spend - p.spend) / nullif(p.spend, 0) * 100 AS spend_change_pct
FROM months AS m
LEFT JOIN months AS p
  ON p.campaign_id IS NOT DISTINCT FROM m.campaign_id
 AND p.month_start = m.month_start - INTERVAL 1 MONTH
