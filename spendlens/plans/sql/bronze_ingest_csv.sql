SELECT * EXCLUDE (source_format, line_id, file_name, received_at, raw_line, verdict),
       TIMESTAMPTZ '2025-04-02 00:30:00+00' AS ingested_at
FROM ${parsed_csv_lines}
WHERE verdict = 'accepted'
