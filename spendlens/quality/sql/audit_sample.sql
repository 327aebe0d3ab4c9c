SELECT ad_id, date, campaign_id, is_non_performing, spend, ctr, conversions,
       count(*) OVER stratum / least(count(*) OVER stratum, 5) AS weight
FROM ${landed_silver}
WINDOW stratum AS (PARTITION BY campaign_id, is_non_performing)
QUALIFY row_number() OVER (
  PARTITION BY campaign_id, is_non_performing
  ORDER BY md5('42|' || ad_id || '|' || coalesce(strftime(date, '%Y-%m-%d'), '')), ad_id, date
) <= 5
