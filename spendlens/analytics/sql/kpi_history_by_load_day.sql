-- Silver is rebuilt for every load day, by making that day a part of the ad's id.
WITH landings AS (
  SELECT *, (ingested_at AT TIME ZONE 'UTC')::DATE AS landed_on FROM ad_days
), load_days AS (
  SELECT DISTINCT landed_on AS load_day FROM landings
), bronze AS (
  SELECT * REPLACE (load_day || ad_id AS ad_id)
  FROM load_days
  JOIN landings ON landed_on <= load_day
)
SELECT load_day, count(ad_id) AS total_ads,
       count(*) FILTER (is_non_performing) AS total_non_performing_ads,
       round(coalesce(sum(exact_spend), 0), 2)::DOUBLE AS total_spend,
       coalesce(sum(conversions), 0)::BIGINT AS total_conversions,
       round(coalesce(sum(exact_waste), 0), 2)::DOUBLE AS total_wasted_spend
FROM load_days
LEFT JOIN ${silver_of_bronze} USING (load_day)
GROUP BY load_day
