WITH spends AS (
  SELECT campaign_id, date, sum(exact_spend) AS spend
  FROM ${landed_silver}
  WHERE campaign_id IS NOT NULL AND date IS NOT NULL
  GROUP BY campaign_id, date
), funds AS (
  SELECT campaign_id, date_trunc('month', month)::DATE AS first_day,
         round(sum(amount::VARCHAR::DECIMAL(38, 18)), 2) AS funded
  FROM campaign_budgets
  WHERE campaign_id IS NOT NULL AND month IS NOT NULL AND isfinite(amount)
  GROUP BY campaign_id, first_day
), calendar AS (
  SELECT *, unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY))::DATE AS date
  FROM (SELECT campaign_id, first_day FROM funds
        UNION SELECT campaign_id, date_trunc('month', date)::DATE FROM spends)
), days AS (
  SELECT campaign_id, date, funded, day(date) AS d, day(last_day(date)) AS n,
         round(coalesce(sum(spend) OVER (PARTITION BY campaign_id, first_day ORDER BY date), 0), 2)
           AS spent
  FROM calendar
  LEFT JOIN funds USING (campaign_id, first_day)
  LEFT JOIN spends USING (campaign_id, date)
  WHERE date <= DATE '2025-03-31'
)
SELECT campaign_id, date, funded::DOUBLE AS budget, spent::DOUBLE AS spend_to_date,
       budget * d / n AS planned_to_date, spend_to_date * n / d AS projected_spend,
       CASE WHEN coalesce(funded, 0) <= 0 THEN 'unbudgeted'
            WHEN spent > funded THEN 'overspent'
            WHEN spent * n > funded * d * 1.1 THEN 'ahead'
            WHEN spent * n < funded * d * 0.9 THEN 'behind'
            ELSE 'on_course' END AS pacing
FROM days
