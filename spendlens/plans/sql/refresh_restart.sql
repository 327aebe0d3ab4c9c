SELECT table_name,
       if(table_name = 'bronze_ads', today.row_count, yesterday.row_count) AS rows_after_failure,
       today.row_count AS rows_after_restart,
       table_name <> 'bronze_ads' AS rebuilt_on_restart
FROM (WITH bronze AS (FROM ad_days) FROM ${refresh_control_totals}) AS yesterday
JOIN ${full_refresh} AS today USING (table_name)
