SELECT date,
       round(sum(exact_spend), 2)::DOUBLE AS daily_spend,
       count(*) FILTER (is_non_performing) AS flagged_ads,
       round(sum(exact_waste), 2)::DOUBLE AS wasted_spend,
       round(sum(if(status = 'PAUSED', exact_waste, 0)), 2)::DOUBLE AS paused_wasted_spend,
       wasted_spend / nullif(daily_spend, 0) AS wasted_share
FROM ${landed_silver}
GROUP BY date
