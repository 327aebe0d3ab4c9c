-- An ad is capped if the pool would not yet be used up at the rate at which it reaches its cap.
WITH ads AS (
  SELECT campaign_id, ad_id, sum(conversions)::BIGINT AS conversions,
         round(sum(exact_waste), 2) AS freed, round(sum(exact_spend - exact_waste), 2) AS kept
  FROM ${landed_silver}
  WHERE campaign_id IS NOT NULL
  GROUP BY ALL
), shares AS (
  SELECT *, greatest(conversions, 0) AS weight, if(conversions > 0, kept * 0.5, 0) AS cap,
         cap / nullif(weight, 0) AS cap_rate, sum(freed) OVER (PARTITION BY campaign_id) AS pool
  FROM ads
), judged AS (
  SELECT *,
         coalesce(sum(cap) OVER so_far
                  + cap_rate * (sum(weight) OVER campaign - sum(weight) OVER so_far) <= pool, true)
           AS is_capped
  FROM shares
  WINDOW campaign AS (PARTITION BY campaign_id),
         so_far AS (PARTITION BY campaign_id ORDER BY cap_rate)
)
SELECT campaign_id, ad_id, conversions, freed::DOUBLE AS freed_spend, kept::DOUBLE AS kept_spend,
       CASE WHEN is_capped THEN cap::DOUBLE
            ELSE (pool - sum(if(is_capped, cap, 0)) OVER campaign)
                 / sum(if(is_capped, 0, weight)) OVER campaign * weight END AS extra_spend
FROM judged
WINDOW campaign AS (PARTITION BY campaign_id)
