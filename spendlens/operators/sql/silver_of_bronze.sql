-- The silver rows of `bronze`, which the caller defines.
WITH records AS (
  SELECT * EXCLUDE (ingested_at, version_rank) FROM ${ranked_bronze} WHERE version_rank = 1
)
FROM ${cleaned_records}
