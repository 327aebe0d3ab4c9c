WITH columns AS (
  SELECT column_name, column_type = 'VARCHAR' AS is_text,
         column_type IN ('DOUBLE', 'INTEGER') AS is_number
  FROM (DESCRIBE ad_days)
), cells AS (
  -- Adding zero makes -0.0 read as 0.0.
  FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (spend + 0 AS spend) FROM ad_days))
  UNPIVOT INCLUDE NULLS (cell FOR cell_column IN (*))
), typed AS (
  SELECT *, if(is_number, cell, NULL)::DOUBLE AS number
  FROM columns
  LEFT JOIN cells ON cell_column = column_name
)
SELECT column_name,
       count(cell_column) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       max(length(cell)) FILTER (is_text)::INT AS max_length,
       min(number) FILTER (isfinite(number)) AS min_value,
       max(number) FILTER (isfinite(number)) AS max_value,
       if(is_number, count(*) FILTER (number < 0 OR NOT isfinite(number)), NULL)
         AS out_of_range_count
FROM typed
GROUP BY column_name, is_number
