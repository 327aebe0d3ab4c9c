SELECT * EXCLUDE (source_format, file_name, received_at, raw_line, verdict),
       received_at AS ingested_at
FROM ${parsed_json_lines}
WHERE verdict = 'accepted'
