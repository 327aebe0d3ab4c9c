-- Every CSV line with its typed record and verdict.
WITH split AS (
  SELECT *,
         regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){15}') AS well_formed,
         [nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
          FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
  FROM ad_csv_lines
)
SELECT 'csv' AS source_format, line_id, file_name, received_at, raw_line,
       f[1] AS ad_id, f[2] AS ad_set_id, f[3] AS campaign_id, f[4] AS campaign_name,
       f[5] AS ad_set_name, f[6] AS ad_name, f[7] AS objective, f[8] AS status,
       try_cast(f[9] AS DOUBLE) AS spend, try_cast(f[10] AS INT) AS impressions,
       try_cast(f[11] AS INT) AS clicks, try_cast(f[12] AS INT) AS conversions,
       try_cast(f[13] AS INT) AS reach, try_cast(f[14] AS INT) AS video_views,
       try_cast(f[15] AS DATE) AS date,
       CASE WHEN coalesce(raw_line, '') = '' OR starts_with(raw_line, 'ad_id,') THEN 'skipped'
            WHEN NOT well_formed THEN 'malformed'
            WHEN NOT regexp_full_match(f[9], '-?[0-9]+(\.[0-9]+)?')
              OR list_bool_or([NOT regexp_full_match(n, '-?[0-9]+') OR try_cast(n AS INT) IS NULL
                               FOR n IN f[10:14] IF n IS NOT NULL])
              OR f[15] <> coalesce(strftime(try_cast(f[15] AS DATE), '%Y-%m-%d'), '')
              THEN 'bad_value'
            WHEN f[1] IS NULL THEN 'missing_id'
            ELSE 'accepted' END AS verdict
FROM split
