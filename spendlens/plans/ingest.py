"""Ingestion of parsed export lines, with a quarantine for invalid lines.

Jobs that write two outputs from the same lines cache them to avoid parsing twice. Cached blocks
lost to an executor failure are recomputed.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.exact import zero_if_null
from spendlens.operators.joins import join_on
from spendlens.plans.refresh import refresh
from spendlens.plans.stages import BRONZE, Counts, publish_bronze, log_stage_counts
from spendlens.sources import exports
from spendlens.sources.exports import EXPORT_FILE_KEY, Repairs
from spendlens.sources.repairs import STANDARD_REPAIRS
from spendlens.sources.warehouse import Warehouse, with_observation

QUARANTINE = "export_quarantine"
RECOVERED = "recovered_ads"
FILE_VALIDATION_RESULTS = "export_files"


@contextmanager
def cached_lines(parsed: DataFrame) -> Iterator[DataFrame]:
    """Cache the parsed lines within the context, keeping `raw_line` only for rejected lines."""
    lines_df = parsed.withColumn(
        "raw_line", F.when(exports.is_rejected(), F.col("raw_line"))
    ).cache()
    try:
        yield lines_df
    finally:
        lines_df.unpersist()


def publish_quarantine(warehouse: Warehouse, parsed: DataFrame) -> Counts:
    """Overwrite the quarantine table with the rejected lines, so reruns add no duplicates."""
    write_metrics = warehouse.publish(QUARANTINE, exports.rejected_lines(parsed))
    return log_stage_counts("quarantine", rejected_lines=write_metrics["rows"])


def recover_quarantined(
    warehouse: Warehouse, repairs: Repairs = STANDARD_REPAIRS
) -> Counts:
    """Reparse lines quarantined for bad values, applying `repairs`.

    Lines that now pass validation overwrite `recovered_ads`. They are bronze rows whose ingestion
    time is when their file was first received, so any refresh can include them without overriding
    a later restatement. The quarantine table is left unchanged as an audit trail of the input.
    """
    quarantined_df = warehouse.read(QUARANTINE).filter(
        F.col("reason") == exports.BAD_VALUE
    )
    parsed_dfs = [
        parse(quarantined_df.filter(F.col("source_format") == source_format), repairs)
        for source_format, parse in exports.PARSERS.items()
    ]
    recovered_df = exports.accepted_records(
        reduce(DataFrame.union, parsed_dfs), "source_format", "line_id"
    )
    return log_stage_counts(
        "recovery", recovered_lines=warehouse.publish(RECOVERED, recovered_df)["rows"]
    )


def ingest_lines(warehouse: Warehouse, parsed: DataFrame, run_time: datetime) -> Counts:
    """Publish accepted lines to bronze with ingestion time `run_time`; quarantine rejected ones."""
    with cached_lines(parsed) as lines_df:
        is_skipped = F.col("verdict") == exports.SKIPPED
        observed_df, observation = with_observation(
            lines_df, {"skipped": F.count_if(is_skipped)}
        )
        counts = publish_quarantine(warehouse, observed_df)
        accepted_df = exports.accepted_records(lines_df).drop("ingested_at")
        counts.update(publish_bronze(warehouse, accepted_df, run_time))
        # Spark drops the observation from a plan whose input turns out to be empty.
        skipped_count = (
            observation.get["skipped"] if any(counts.values()) else lines_df.count()
        )
    return log_stage_counts("ingest", **counts, skipped_lines=skipped_count)


def ingest_clean_files(warehouse: Warehouse, parsed: DataFrame) -> DataFrame:
    """Load files all or nothing: one rejected line keeps its whole file out of bronze.

    Returns each file's verdict, with the number of its records found in the bronze table.
    """
    with cached_lines(parsed) as lines_df:
        warehouse.publish(FILE_VALIDATION_RESULTS, exports.validate_files(lines_df))
        files_df = warehouse.read(FILE_VALIDATION_RESULTS)
        rejected_files_df = files_df.filter(~F.col("loaded")).select(*EXPORT_FILE_KEY)
        accepted_df = exports.accepted_records(lines_df, *EXPORT_FILE_KEY)
        warehouse.publish(
            BRONZE,
            join_on(accepted_df, rejected_files_df, EXPORT_FILE_KEY, "left_anti"),
        )
    loaded_counts_df = (
        warehouse.read(BRONZE)
        .groupBy(*EXPORT_FILE_KEY)
        .agg(F.count("*").alias("loaded_rows"))
    )
    results_df = join_on(files_df, loaded_counts_df, EXPORT_FILE_KEY, "left")
    return results_df.withColumn("loaded_rows", zero_if_null("loaded_rows"))


def refresh_from_lines(
    warehouse: Warehouse, parsed: DataFrame, run_time: datetime, **options: Any
) -> Counts:
    """Quarantine rejected lines and run `refresh` on the accepted ones, forwarding `options`.

    A record's ingestion time is when its file was received, so later files restate earlier ones.
    """
    with cached_lines(parsed) as lines_df:
        counts = publish_quarantine(warehouse, lines_df)
        return counts | refresh(
            warehouse, exports.accepted_records(lines_df), run_time, **options
        )
