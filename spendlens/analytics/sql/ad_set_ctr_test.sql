WITH ads AS (
  SELECT ad_set_id, ad_id, sum(impressions) AS n1, sum(clicks) AS c1,
         sum(n1) OVER (PARTITION BY ad_set_id) - n1 AS n2,
         sum(c1) OVER (PARTITION BY ad_set_id) - c1 AS c2
  FROM ${landed_silver}
  WHERE ad_set_id IS NOT NULL AND clicks BETWEEN 0 AND impressions
  GROUP BY ad_set_id, ad_id
)
SELECT ad_set_id, ad_id, n1::BIGINT AS impressions, c1::BIGINT AS clicks,
       n2::BIGINT AS rest_impressions, c2::BIGINT AS rest_clicks,
       CASE WHEN n2 > 0 AND p > 0 AND p < 1
            THEN (c1 / n1 - c2 / n2) / sqrt(p * (1 - p) * (1 / n1 + 1 / n2)) END AS z_score,
       CASE WHEN z_score > 1.96 THEN 'better' WHEN z_score < -1.96 THEN 'worse'
            ELSE 'unclear' END AS verdict
FROM (SELECT *, (c1 + c2) / (n1 + n2) AS p FROM ads)
