WITH silver AS ${merged_silver}, touched AS (
  SELECT campaign_id, campaign_name, objective FROM silver WHERE from_pull
  UNION
  SELECT stored.campaign_id, stored.campaign_name, stored.objective
  FROM ${landed_silver} AS stored
  JOIN ad_pull ON ad_pull.ad_id = stored.ad_id AND ad_pull.date IS NOT DISTINCT FROM stored.date
)
SELECT *,
       if(EXISTS (FROM touched
                  WHERE touched.campaign_id IS NOT DISTINCT FROM report.campaign_id
                    AND touched.campaign_name IS NOT DISTINCT FROM report.campaign_name
                    AND touched.objective IS NOT DISTINCT FROM report.objective),
          TIMESTAMPTZ '2025-04-02 06:30:00+00', TIMESTAMPTZ '2025-04-02 00:30:00+00') AS updated_at
FROM ${campaign_summary_of_silver} AS report
