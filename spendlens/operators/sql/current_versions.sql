-- The current version of every landed ad-day, valid or not.
WITH bronze AS (FROM ad_days)
SELECT * EXCLUDE (version_rank) FROM ${ranked_bronze} WHERE version_rank = 1
