-- Tries every split by joining it with all of its ad's days.
WITH days AS (
  SELECT ad_id, date, round(ctr * 10000)::BIGINT AS units
  FROM ${landed_silver}
  WHERE date IS NOT NULL AND clicks BETWEEN 0 AND impressions
), splits AS (
  SELECT ad_id, split.date AS change_date, count(*) AS n,
         count(*) FILTER (days.date < split.date) AS n1,
         count(*) FILTER (days.date >= split.date) AS n2,
         sum(days.units) FILTER (days.date < split.date) AS sum1,
         sum(days.units) FILTER (days.date >= split.date) AS sum2,
         n * sum(days.units * days.units) - sum(days.units) * sum(days.units) AS variation
  FROM days AS split
  JOIN days USING (ad_id)
  GROUP BY ad_id, split.date
)
SELECT ad_id, change_date, sum1 / n1 / 10000 AS ctr_before, sum2 / n2 / 10000 AS ctr_after,
       pow(sum2 * n1 - sum1 * n2, 2) / (variation * n1 * n2) AS explained_share
FROM splits
WHERE least(n1, n2) >= 5 AND variation > 0
  AND explained_share * (n - 2) >= 25 * (1 - explained_share)
QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY explained_share DESC, change_date) = 1
