WITH silver AS ${landed_silver}
SELECT *, TIMESTAMPTZ '2025-04-02 00:30:00+00' AS updated_at FROM ${campaign_summary_of_silver}
