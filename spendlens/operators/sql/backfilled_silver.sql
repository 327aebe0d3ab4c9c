-- Silver after the newest pull's days are rebuilt from that pull alone.
SELECT *, false AS replaced
FROM ${landed_silver} AS stored
WHERE NOT EXISTS (FROM ad_pull WHERE ad_pull.date IS NOT DISTINCT FROM stored.date)
UNION ALL
SELECT *, true FROM ${pulled_silver}
