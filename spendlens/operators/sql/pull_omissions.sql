SELECT ad_id, date, campaign_id, spend, is_non_performing,
       ad_id NOT IN (SELECT ad_id FROM ad_pull) AS whole_ad_missing
FROM ${landed_silver} AS stored
WHERE EXISTS (FROM ad_pull WHERE ad_pull.date IS NOT DISTINCT FROM stored.date)
  AND NOT EXISTS (
    FROM ad_pull
    WHERE ad_pull.ad_id = stored.ad_id AND ad_pull.date IS NOT DISTINCT FROM stored.date
  )
