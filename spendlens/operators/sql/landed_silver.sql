-- The silver rows of everything landed so far.
WITH bronze AS (FROM ad_days)
FROM ${silver_of_bronze}
