"""Schema drift detection for JSON exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.schema import RECORD_COLUMNS
from spendlens.sources.exports import json_objects
from spendlens.sources.json_text import key_paths


def schema_drift(lines: DataFrame) -> DataFrame:
    """Return counts and first/last seen times per key path (at any depth) and value type.

    Includes every line that is a single JSON object, even if its values cannot be loaded.
    `is_declared` marks keys in the record schema; all others are silently dropped on load.
    """
    return (
        json_objects(lines)
        .select(
            "line_id",
            "file_name",
            "received_at",
            F.inline(key_paths(F.col("raw_line"))),
        )
        .groupBy("key_path", "value_type")
        .agg(
            F.col("key_path")
            .isin([f"/{name}" for name in RECORD_COLUMNS])
            .alias("is_declared"),
            F.count("*").alias("line_count"),
            F.count_distinct("file_name").alias("file_count"),
            F.min("received_at").alias("first_seen_at"),
            F.max("received_at").alias("last_seen_at"),
            F.min("line_id").alias("example_line_id"),
        )
    )
