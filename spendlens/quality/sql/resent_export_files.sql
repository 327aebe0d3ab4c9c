-- Compares the files' lines themselves, not their hashes.
WITH files AS (
  SELECT source_format, file_name, min(received_at) AS received_at, count(*) AS line_count,
         list(raw_line ORDER BY raw_line) AS content
  FROM (SELECT 'csv' AS source_format, * FROM ad_csv_lines
        UNION ALL
        SELECT 'json', * FROM ad_json_lines)
  GROUP BY source_format, file_name
)
SELECT source_format, file_name, received_at, line_count,
       first_value(file_name) OVER copies AS original_file_name,
       first_value(received_at) OVER copies AS original_received_at
FROM files
WINDOW copies AS (PARTITION BY source_format, content ORDER BY received_at, file_name)
QUALIFY file_name <> original_file_name
