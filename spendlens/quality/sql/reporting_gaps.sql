WITH reported AS (SELECT DISTINCT ad_id, date FROM ad_days WHERE date IS NOT NULL)
SELECT earlier.ad_id, earlier.date + 1 AS gap_start, later.date - 1 AS gap_end,
       (later.date - earlier.date - 1)::INT AS missing_days
FROM reported AS earlier
ASOF JOIN reported AS later ON earlier.ad_id = later.ad_id AND earlier.date < later.date
WHERE missing_days > 0
