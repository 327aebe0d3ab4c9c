FROM ${gold_daily_trend}
ORDER BY date DESC NULLS LAST
LIMIT 5
