WITH centred AS (
  SELECT campaign_id, ad_id,
         ln(spend) - avg(ln(spend)) OVER ad AS x,
         ln(impressions) - avg(ln(impressions)) OVER ad AS y,
         min(spend) OVER ad < max(spend) OVER ad AS varies
  FROM ${landed_silver}
  WINDOW ad AS (PARTITION BY campaign_id, ad_id)
)
SELECT campaign_id, count(*) AS row_count, count(DISTINCT ad_id) AS ads,
       sum(x * y) FILTER (varies) / sum(x * x) FILTER (varies) AS elasticity
FROM centred
GROUP BY campaign_id
