FROM ${parsed_csv_lines}
UNION ALL
FROM ${parsed_json_lines}
