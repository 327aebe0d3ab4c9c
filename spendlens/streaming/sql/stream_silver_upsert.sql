SELECT * EXCLUDE (transformed_at) FROM ${silver_build}
