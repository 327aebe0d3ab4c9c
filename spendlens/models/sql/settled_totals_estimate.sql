WITH dates AS (
  SELECT DISTINCT date, (DATE '2025-04-01' - date)::INT AS age_days
  FROM ad_days
  WHERE date < DATE '2025-04-01'
), moments AS (
  SELECT DISTINCT date, age_days, unnest(range(1, 29) || [age_days])::INT AS k FROM dates
), records AS (
  WITH bronze AS (FROM ad_days)
  FROM ${ranked_bronze} JOIN moments USING (date)
  WHERE (ingested_at AT TIME ZONE 'UTC')::DATE <= date + k
  QUALIFY version_rank = min(version_rank) OVER (PARTITION BY ad_id, date, k)
), known AS (
  SELECT moments.*,
         unnest(['spend', 'conversions', 'wasted_spend']) AS metric,
         coalesce(unnest([round(sum(exact_spend), 2), sum(conversions)::BIGINT,
                          round(sum(exact_waste), 2)]), 0) AS total
  FROM moments
  LEFT JOIN ${cleaned_records} AS silver USING (date, k)
  GROUP BY moments.date, moments.age_days, moments.k
), factors AS (
  SELECT now.metric, now.k,
         if(sum(now.total) > 0, sum(later.total)::DOUBLE / sum(now.total)::DOUBLE, 1) AS factor
  FROM known AS now
  JOIN known AS later ON (later.date, later.metric, later.k) = (now.date, now.metric, now.k + 1)
  WHERE now.age_days > now.k AND now.k < 28
  GROUP BY now.metric, now.k
)
SELECT date, known.metric, age_days, total::DOUBLE AS known_value,
       coalesce(product(factor), 1) AS growth_factor,
       known_value * growth_factor AS settled_estimate
FROM known
LEFT JOIN factors ON factors.metric = known.metric AND factors.k >= age_days
WHERE known.k = age_days
GROUP BY date, known.metric, age_days, total
