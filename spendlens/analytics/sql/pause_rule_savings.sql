WITH silver AS ${landed_silver}, flagged AS (
  SELECT ad_id, date, lag(date, 2) OVER (PARTITION BY ad_id ORDER BY date) AS two_flags_before
  FROM silver
  WHERE is_non_performing AND date IS NOT NULL
), paused AS (
  SELECT ad_id, min(date) AS pause_date FROM flagged WHERE two_flags_before = date - 2 GROUP BY ALL
)
SELECT paused.ad_id, pause_date, count(date) AS later_days,
       round(coalesce(sum(exact_spend), 0), 2)::DOUBLE AS saved_spend,
       round(coalesce(sum(exact_waste), 0), 2)::DOUBLE AS saved_waste,
       coalesce(sum(conversions), 0)::BIGINT AS lost_conversions
FROM paused
LEFT JOIN silver ON silver.ad_id = paused.ad_id AND date > pause_date
GROUP BY paused.ad_id, pause_date
