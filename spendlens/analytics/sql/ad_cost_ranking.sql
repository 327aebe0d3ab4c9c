WITH ads AS (
  SELECT objective, ad_id, (round(sum(exact_spend), 2) * 100)::HUGEINT AS cents,
         sum(conversions) AS results
  FROM ${landed_silver}
  GROUP BY ALL
), costs AS (
  SELECT objective, ad_id, cents / 100 AS spend, results::BIGINT AS conversions,
         CASE WHEN results > 0 THEN ((2 * cents + results) // (2 * results)) / 100
              END AS cost_per_conversion
  FROM ads
)
SELECT *, rank() OVER peers AS cost_rank, percent_rank() OVER peers AS cost_percentile
FROM costs
WINDOW peers AS (PARTITION BY objective ORDER BY cost_per_conversion NULLS LAST)
