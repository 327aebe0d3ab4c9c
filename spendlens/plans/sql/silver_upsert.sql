SELECT * EXCLUDE (exact_spend, exact_waste, from_pull),
       if(from_pull, TIMESTAMPTZ '2025-04-02 06:30:00+00', TIMESTAMPTZ '2025-04-02 00:30:00+00')
         AS transformed_at
FROM ${merged_silver}
