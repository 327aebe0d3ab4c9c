SELECT (SELECT count(*) FROM ad_days) AS bronze_rows,
       (SELECT count(*) FROM (SELECT DISTINCT ad_id, date FROM ad_days)) AS deduplicated_rows,
       (SELECT count(*) FROM ${current_versions} WHERE isfinite(spend) AND spend > 0)
         AS positive_spend_rows,
       count(*) AS silver_rows,
       count(*) FILTER (is_non_performing) AS flagged_rows
FROM ${landed_silver}
