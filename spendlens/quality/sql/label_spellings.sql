WITH spellings AS (
  SELECT label, spelling, count(*) AS row_count
  FROM ad_days
  UNPIVOT (spelling FOR label IN (campaign_name, ad_set_name, ad_name, objective, status))
  GROUP BY label, spelling
)
SELECT *,
       first_value(spelling) OVER alike AS usual_spelling,
       first_value(row_count) OVER alike AS usual_row_count
FROM spellings
WINDOW alike AS (
  PARTITION BY label, nfc_normalize(lower(trim(spelling, ' '))) ORDER BY row_count DESC, spelling
)
QUALIFY spelling <> usual_spelling
