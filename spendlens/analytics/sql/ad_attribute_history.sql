WITH days AS (
  SELECT *,
         row_number() OVER (PARTITION BY ad_id ORDER BY date)
         - row_number() OVER (PARTITION BY ad_id, campaign_id, ad_set_id, ad_name, status
                              ORDER BY date) AS run
  FROM ${current_versions}
  WHERE date IS NOT NULL
)
SELECT ad_id, min(date) AS valid_from,
       lead(min(date)) OVER (PARTITION BY ad_id ORDER BY min(date)) AS valid_to,
       campaign_id, ad_set_id, ad_name, status, count(*) AS days_reported
FROM days
GROUP BY ad_id, campaign_id, ad_set_id, ad_name, status, run
