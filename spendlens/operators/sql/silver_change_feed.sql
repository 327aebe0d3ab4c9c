WITH compared AS (
  SELECT coalesce(o.ad_id, n.ad_id) AS ad_id, coalesce(o.date, n.date) AS date,
         CASE WHEN o.ad_id IS NULL THEN 'insert'
              WHEN n.ad_id IS NULL THEN 'delete'
              ELSE 'update' END AS change_type,
         CASE WHEN change_type = 'update' THEN concat_ws(',',
           if(o.ad_set_id IS DISTINCT FROM n.ad_set_id, 'ad_set_id', NULL),
           if(o.campaign_id IS DISTINCT FROM n.campaign_id, 'campaign_id', NULL),
           if(o.campaign_name IS DISTINCT FROM n.campaign_name, 'campaign_name', NULL),
           if(o.ad_set_name IS DISTINCT FROM n.ad_set_name, 'ad_set_name', NULL),
           if(o.ad_name IS DISTINCT FROM n.ad_name, 'ad_name', NULL),
           if(o.objective IS DISTINCT FROM n.objective, 'objective', NULL),
           if(o.status IS DISTINCT FROM n.status, 'status', NULL),
           if(o.spend <> n.spend, 'spend', NULL),
           if(o.impressions <> n.impressions, 'impressions', NULL),
           if(o.clicks <> n.clicks, 'clicks', NULL),
           if(o.conversions <> n.conversions, 'conversions', NULL),
           if(o.reach <> n.reach, 'reach', NULL),
           if(o.video_views <> n.video_views, 'video_views', NULL)) END AS changed_columns,
         o.spend AS old_spend, n.spend AS new_spend,
         o.is_non_performing AS old_flag, n.is_non_performing AS new_flag
  FROM ${landed_silver} AS o
  FULL JOIN ${merged_silver} AS n ON o.ad_id = n.ad_id AND o.date IS NOT DISTINCT FROM n.date
)
FROM compared
WHERE changed_columns IS DISTINCT FROM ''
