WITH versions AS ${current_versions}, claims(attribute, owner_id, claim) AS (
  SELECT 'ad_set_id', ad_id, ad_set_id FROM versions
  UNION ALL SELECT 'campaign_id', ad_set_id, campaign_id FROM versions
  UNION ALL SELECT 'ad_set_name', ad_set_id, ad_set_name FROM versions
  UNION ALL SELECT 'campaign_name', campaign_id, campaign_name FROM versions
  UNION ALL SELECT 'objective', campaign_id, objective FROM versions
), votes AS (
  SELECT attribute, owner_id, claim, count(*) AS n
  FROM claims
  WHERE owner_id IS NOT NULL AND claim IS NOT NULL
  GROUP BY ALL
)
SELECT attribute, owner_id, count(*) AS distinct_values,
       first(claim ORDER BY n DESC, claim) AS top_value, max(n) AS top_rows,
       (sum(n) - max(n))::BIGINT AS other_rows
FROM votes
GROUP BY attribute, owner_id
HAVING count(*) > 1
