SELECT * EXCLUDE (exact_spend, exact_waste),
       TIMESTAMPTZ '2025-04-02 00:30:00+00' AS transformed_at
FROM ${landed_silver}
