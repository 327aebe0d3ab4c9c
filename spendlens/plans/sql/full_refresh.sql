WITH bronze AS (FROM ad_days UNION ALL FROM ${bronze_ingest})
FROM ${refresh_control_totals}
