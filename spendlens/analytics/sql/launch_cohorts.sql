WITH days AS (
  SELECT *, min(date) OVER (PARTITION BY ad_id) AS launch, min(date) OVER () AS first_date
  FROM ${landed_silver}
  WHERE date IS NOT NULL
), weeks AS (
  SELECT launch = first_date AS already_running,
         if(launch = first_date, NULL, date_trunc('week', launch)::DATE) AS launch_week,
         ((date - launch) // 7)::INT AS age_weeks,
         count(DISTINCT ad_id) AS running_ads,
         round(sum(exact_spend), 2)::DOUBLE AS spend,
         round(sum(exact_waste), 2)::DOUBLE AS wasted_spend,
         sum(conversions)::BIGINT AS conversions,
         sum(clicks) / sum(impressions) * 100 AS ctr
  FROM days
  GROUP BY already_running, launch_week, age_weeks
)
SELECT weeks.already_running, weeks.launch_week, weeks.age_weeks, weeks.running_ads,
       weeks.running_ads / first_week.running_ads AS running_share,
       weeks.spend, weeks.wasted_spend, weeks.conversions, weeks.ctr
FROM weeks
JOIN (FROM weeks WHERE age_weeks = 0) AS first_week
  ON weeks.launch_week IS NOT DISTINCT FROM first_week.launch_week
