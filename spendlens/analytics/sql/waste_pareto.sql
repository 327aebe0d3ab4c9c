WITH ads AS (
  SELECT ad_id, round(sum(exact_spend), 2) AS waste
  FROM ${landed_silver}
  WHERE is_non_performing
  GROUP BY ad_id
)
SELECT ad_id, row_number() OVER worst_first AS waste_rank, waste::DOUBLE AS wasted_spend,
       (sum(waste) OVER worst_first)::DOUBLE AS cumulative_waste,
       sum(waste) OVER worst_first / sum(waste) OVER () AS cumulative_share,
       100 * (sum(waste) OVER worst_first - waste) < 80 * sum(waste) OVER () AS in_top_80
FROM ads
WINDOW worst_first AS (ORDER BY waste DESC, ad_id)
