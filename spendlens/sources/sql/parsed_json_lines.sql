-- Every JSON line with its typed record and verdict. DuckDB reads NaN, trailing commas and
-- repeated keys differently, so lines with those are left to the parser's own tests.
WITH objects AS (
  SELECT *,
         CASE WHEN json_valid(raw_line) THEN if(json_type(raw_line) = 'OBJECT', raw_line, NULL)
              END AS doc,
         ['ad_id', 'ad_set_id', 'campaign_id', 'campaign_name', 'ad_set_name', 'ad_name',
          'objective', 'status', 'spend', 'impressions', 'clicks', 'conversions', 'reach',
          'video_views', 'date'] AS column_names
  FROM ad_json_lines
), split AS (
  SELECT *,
         [json_extract_string(doc, c) FOR c IN column_names] AS f,
         [nullif(json_type(doc, c), 'NULL') FOR c IN column_names] AS kind
  FROM objects
)
SELECT 'json' AS source_format, line_id, file_name, received_at, raw_line,
       f[1] AS ad_id, f[2] AS ad_set_id, f[3] AS campaign_id, f[4] AS campaign_name,
       f[5] AS ad_set_name, f[6] AS ad_name, f[7] AS objective, f[8] AS status,
       try_cast(f[9] AS DOUBLE) AS spend, try_cast(f[10] AS INT) AS impressions,
       try_cast(f[11] AS INT) AS clicks, try_cast(f[12] AS INT) AS conversions,
       try_cast(f[13] AS INT) AS reach, try_cast(f[14] AS INT) AS video_views,
       try_cast(f[15] AS DATE) AS date,
       CASE WHEN coalesce(raw_line, '') = '' THEN 'skipped'
            WHEN doc IS NULL THEN 'malformed'
            WHEN list_bool_or([k <> 'VARCHAR' FOR k IN kind[1:8] || kind[15:15]])
              OR kind[9] NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              OR list_bool_or([kind[i] NOT IN ('BIGINT', 'UBIGINT') OR try_cast(f[i] AS INT) IS NULL
                               FOR i IN range(10, 15) IF kind[i] IS NOT NULL])
              OR f[15] <> coalesce(strftime(try_cast(f[15] AS DATE), '%Y-%m-%d'), 'no day')
              THEN 'bad_value'
            WHEN f[1] IS NULL THEN 'missing_id'
            ELSE 'accepted' END AS verdict
FROM split
