WITH baselines AS (
  SELECT *, list_sort(list(exact_spend) OVER look_back) AS baseline
  FROM ${landed_silver}
  WHERE date IS NOT NULL
  WINDOW look_back AS (PARTITION BY ad_id ORDER BY date
                       RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
), medians AS (
  SELECT *, len(baseline) AS n, baseline[(n + 1) // 2] + baseline[n // 2 + 1] AS twice_median
  FROM baselines
)
SELECT ad_id, date, campaign_id, spend, n::INT AS baseline_days,
       twice_median::DOUBLE / 2 AS baseline_median, spend / baseline_median AS spike_ratio
FROM medians
WHERE n >= 7 AND 2 * exact_spend > 3 * twice_median
