WITH bronze AS (
  SELECT * EXCLUDE (source_format, line_id, file_name, received_at, raw_line, verdict),
         received_at AS ingested_at
  FROM ${parsed_export_lines}
  WHERE verdict = 'accepted'
), silver AS ${silver_of_bronze}
SELECT *, TIMESTAMPTZ '2025-04-02 00:30:00+00' AS updated_at FROM ${campaign_summary_of_silver}
