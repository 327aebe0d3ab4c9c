SELECT source_format, line_id, file_name, verdict AS reason, raw_line
FROM ${parsed_export_lines}
WHERE verdict NOT IN ('accepted', 'skipped')
