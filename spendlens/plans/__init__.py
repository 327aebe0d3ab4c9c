"""Batch jobs that publish tables: ingestion, the daily refresh and incremental maintenance."""
