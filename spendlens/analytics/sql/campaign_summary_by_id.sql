WITH usual AS (
  SELECT campaign_id AS id, campaign_name AS usual_name, objective AS usual_objective,
         count(*) OVER (PARTITION BY campaign_id) AS merged_groups
  FROM ${landed_silver}
  GROUP BY campaign_id, campaign_name, objective
  QUALIFY row_number() OVER (
    PARTITION BY campaign_id
    ORDER BY count(*) DESC, campaign_name NULLS FIRST, objective NULLS FIRST
  ) = 1
), silver AS (
  SELECT days.* REPLACE (if(id IS NULL, NULL, usual_name) AS campaign_name,
                         if(id IS NULL, NULL, usual_objective) AS objective)
  FROM ${landed_silver} AS days
  JOIN usual ON campaign_id IS NOT DISTINCT FROM id
)
SELECT report.*, merged_groups
FROM ${campaign_summary_of_silver} AS report
JOIN usual ON campaign_id IS NOT DISTINCT FROM id
