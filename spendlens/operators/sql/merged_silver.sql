-- Silver after the newest pull is merged in.
SELECT *, false AS from_pull
FROM ${landed_silver} AS stored
WHERE NOT EXISTS (
  FROM ad_pull WHERE ad_pull.ad_id = stored.ad_id AND ad_pull.date IS NOT DISTINCT FROM stored.date
)
UNION ALL
SELECT *, true FROM ${pulled_silver}
