WITH landings AS (
  SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS load_day FROM ad_days
), calendar AS (
  SELECT unnest(generate_series(min(load_day), max(load_day), INTERVAL 1 DAY))::DATE AS load_day
  FROM landings
), days AS (
  SELECT calendar.load_day, count(landings.load_day) AS row_count
  FROM calendar
  LEFT JOIN landings ON calendar.load_day = landings.load_day
  GROUP BY calendar.load_day
), compared AS (
  SELECT load_day, row_count,
         (SELECT if(count(*) >= 3, median(row_count), NULL)
          FROM (FROM days AS earlier
                WHERE earlier.load_day < days.load_day AND earlier.row_count > 0
                ORDER BY earlier.load_day DESC LIMIT 7)) AS usual_rows
  FROM days
)
SELECT *,
       CASE WHEN row_count = 0 THEN 'missing'
            WHEN usual_rows IS NULL THEN 'unknown'
            WHEN row_count * 1.5 < usual_rows THEN 'low'
            WHEN row_count > usual_rows * 1.5 THEN 'high'
            ELSE 'normal' END AS verdict
FROM compared
