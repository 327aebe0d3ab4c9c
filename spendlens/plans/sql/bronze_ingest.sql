SELECT *, TIMESTAMPTZ '2025-04-02 00:30:00+00' AS ingested_at FROM ad_pull
