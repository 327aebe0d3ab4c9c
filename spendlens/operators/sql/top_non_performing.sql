FROM ${gold_non_performing_ads}
ORDER BY spend DESC, ad_id, date NULLS LAST
LIMIT 10
