WITH campaigns AS (
  SELECT campaign_id, campaign_name, objective,
         round(sum(exact_spend), 2)::DOUBLE AS total_spend,
         round((total_spend * (count(*) FILTER (is_non_performing) / count(*)))
               ::VARCHAR::DECIMAL(38, 20), 2) AS estimate,
         round(sum(exact_waste), 2) AS actual
  FROM ${landed_silver}
  GROUP BY campaign_id, campaign_name, objective
)
SELECT campaign_id, campaign_name, objective, total_spend,
       estimate::DOUBLE AS wasted_spend_estimate, actual::DOUBLE AS actual_wasted_spend,
       (estimate - actual)::DOUBLE AS estimate_gap
FROM campaigns
