WITH limits AS (
  SELECT ctr_below, unnest([10, 25, 50, 100, 200]) AS spend_above
  FROM (SELECT unnest([0.25, 0.5, 0.75, 1.0])::DOUBLE AS ctr_below)
)
SELECT ctr_below, spend_above, count(ad_id) AS flagged_rows, count(DISTINCT ad_id) AS flagged_ads,
       round(coalesce(sum(exact_spend), 0), 2)::DOUBLE AS wasted_spend
FROM limits
LEFT JOIN ${landed_silver} ON ctr < ctr_below AND conversions = 0 AND spend > spend_above
GROUP BY ctr_below, spend_above
