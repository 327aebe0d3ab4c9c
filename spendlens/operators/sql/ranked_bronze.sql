-- The rows of `bronze`, which the caller defines, numbered from each current version down.
SELECT *,
       row_number() OVER (
         PARTITION BY ad_id, date
         ORDER BY ingested_at DESC NULLS LAST, spend DESC NULLS LAST,
                  impressions DESC NULLS LAST, clicks DESC NULLS LAST,
                  conversions DESC NULLS LAST, reach DESC NULLS LAST, video_views DESC NULLS LAST,
                  ad_set_id NULLS LAST, campaign_id NULLS LAST, campaign_name NULLS LAST,
                  ad_set_name NULLS LAST, ad_name NULLS LAST, objective NULLS LAST,
                  status NULLS LAST
       ) AS version_rank
FROM bronze
