SELECT source_format, file_name,
       count(*) AS line_count,
       count(*) FILTER (verdict = 'skipped') AS skipped_lines,
       count(*) FILTER (verdict = 'accepted') AS accepted_lines,
       line_count - skipped_lines - accepted_lines AS rejected_lines,
       min(line_id) FILTER (verdict NOT IN ('accepted', 'skipped')) AS first_rejected_line_id,
       rejected_lines = 0 AS loaded,
       if(loaded, accepted_lines, 0) AS loaded_rows
FROM ${parsed_export_lines}
GROUP BY source_format, file_name
