WITH bronze AS (SELECT *, count(*) OVER (PARTITION BY ad_id, date) AS versions FROM ad_days)
SELECT * EXCLUDE (version_rank) FROM ${ranked_bronze} WHERE version_rank = 1
