WITH bronze AS (FROM ad_days)
SELECT * EXCLUDE (version_rank),
       CASE WHEN version_rank > 1 THEN 'duplicate'
            WHEN spend IS NULL OR NOT isfinite(spend) OR spend <= 0 THEN 'invalid_spend'
            WHEN impressions IS NULL OR impressions <= 0 THEN 'invalid_impressions'
            END AS reason
FROM ${ranked_bronze}
WHERE reason IS NOT NULL
