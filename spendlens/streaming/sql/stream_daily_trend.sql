SELECT * EXCLUDE (updated_at) FROM ${gold_daily_trend}
