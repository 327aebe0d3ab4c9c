WITH ads AS (
  SELECT campaign_id, ad_id, round(sum(exact_spend), 2) AS waste, count(*) AS flagged_days
  FROM ${landed_silver}
  WHERE is_non_performing
  GROUP BY ALL
)
SELECT campaign_id, ad_id,
       row_number() OVER (PARTITION BY campaign_id ORDER BY waste DESC, ad_id)::INT AS waste_rank,
       waste::DOUBLE AS wasted_spend, flagged_days,
       waste / sum(waste) OVER (PARTITION BY campaign_id) AS campaign_share
FROM ads
QUALIFY waste_rank <= 10
