WITH exported AS (
  WITH bronze AS (
    SELECT *, received_at AS ingested_at FROM ${parsed_export_lines} WHERE verdict = 'accepted'
  )
  FROM ${ranked_bronze} WHERE version_rank = 1
), landed AS (
  FROM ${current_versions} WHERE ad_id IN (SELECT ad_id FROM exported)
), compared AS (
  SELECT coalesce(e.ad_id, l.ad_id) AS ad_id, coalesce(e.date, l.date) AS date,
         CASE WHEN l.ad_id IS NULL THEN 'not_landed'
              WHEN e.ad_id IS NULL THEN 'not_exported'
              ELSE 'differs' END AS finding,
         CASE WHEN finding = 'differs' THEN concat_ws(',',
           if(coalesce(e.ad_set_id, '') <> coalesce(l.ad_set_id, ''), 'ad_set_id', NULL),
           if(coalesce(e.campaign_id, '') <> coalesce(l.campaign_id, ''), 'campaign_id', NULL),
           if(coalesce(e.campaign_name, '') <> coalesce(l.campaign_name, ''),
              'campaign_name', NULL),
           if(coalesce(e.ad_set_name, '') <> coalesce(l.ad_set_name, ''), 'ad_set_name', NULL),
           if(coalesce(e.ad_name, '') <> coalesce(l.ad_name, ''), 'ad_name', NULL),
           if(coalesce(e.objective, '') <> coalesce(l.objective, ''), 'objective', NULL),
           if(coalesce(e.status, '') <> coalesce(l.status, ''), 'status', NULL),
           if(coalesce(e.spend, 0) <> coalesce(l.spend, 0), 'spend', NULL),
           if(coalesce(e.impressions, 0) <> coalesce(l.impressions, 0), 'impressions', NULL),
           if(coalesce(e.clicks, 0) <> coalesce(l.clicks, 0), 'clicks', NULL),
           if(coalesce(e.conversions, 0) <> coalesce(l.conversions, 0), 'conversions', NULL),
           if(coalesce(e.reach, 0) <> coalesce(l.reach, 0), 'reach', NULL),
           if(coalesce(e.video_views, 0) <> coalesce(l.video_views, 0), 'video_views', NULL))
           END AS differing_columns,
         e.spend AS exported_spend, l.spend AS landed_spend,
         e.ingested_at > l.ingested_at AS export_is_newer
  FROM exported AS e
  FULL JOIN landed AS l ON e.ad_id = l.ad_id AND e.date IS NOT DISTINCT FROM l.date
)
FROM compared
WHERE differing_columns IS DISTINCT FROM ''
