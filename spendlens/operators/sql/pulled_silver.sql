-- The silver rows of the newest pull alone.
WITH bronze AS ${bronze_ingest}
FROM ${silver_of_bronze}
