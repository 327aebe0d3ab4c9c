"""Rolling-window retention for published tables, with archiving of expired records."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from spendlens.operators.partitions import partition_values
from spendlens.plans.incremental import resume_interrupted_merge
from spendlens.plans.stages import (
    BRONZE,
    SILVER,
    Counts,
    publish_reports,
    log_stage_counts,
)
from spendlens.sources.partitioned import PartitionedTable
from spendlens.sources.warehouse import Warehouse, empty_dataframe

ARCHIVE = "bronze_archive"


def apply_retention(
    warehouse: Warehouse, run_date: date, run_time: datetime, window_days: int = 90
) -> Counts:
    """Expire rows dated more than `window_days` before `run_date`; null dates never expire.

    Expired bronze rows move unchanged to the date-partitioned `bronze_archive`. Expired silver rows
    are deleted, and the reports are republished without them. Bronze and silver are updated last,
    so the next run can detect and complete any interrupted work. If no rows have expired, nothing
    is written unless an interrupted merge must be completed first.
    """
    is_expired = F.coalesce(
        F.col("date") < run_date - timedelta(window_days), F.lit(False)
    )
    for name in (BRONZE, SILVER):
        warehouse.restore(name)
    resume_interrupted_merge(warehouse, run_time)
    bronze_df = warehouse.read(BRONZE)
    silver_table = PartitionedTable(warehouse, SILVER)
    silver_df = silver_table.read()
    expired_bronze_dates, expired_silver_dates = (
        partition_values(df.filter(is_expired)) for df in (bronze_df, silver_df)
    )

    archive_table = PartitionedTable(warehouse, ARCHIVE).declare(bronze_df.schema)
    if expired_bronze_dates:
        expired_df = bronze_df.filter(is_expired)
        archived_df = archive_table.read(expired_bronze_dates)
        if archived_df.isEmpty():
            # Write directly from each input task: fewer archive files are not worth a shuffle.
            archive_table.append(expired_df, "ad_id", is_clustered=True)
        else:
            # exceptAll preserves source duplicates while keeping reruns idempotent.
            archive_table.append(
                expired_df.exceptAll(archived_df.select(*bronze_df.columns)), "ad_id"
            )
    if expired_silver_dates:
        publish_reports(warehouse, run_time, where=~is_expired)
        if silver_table.has_layout():
            silver_table.replace(
                expired_silver_dates, empty_dataframe(warehouse.spark, silver_df.schema)
            )
        else:
            warehouse.rewrite(SILVER, silver_df.filter(~is_expired))
    if expired_bronze_dates:
        warehouse.rewrite(BRONZE, bronze_df.filter(~is_expired))
    return log_stage_counts(
        "retention", expired_days=len({*expired_bronze_dates, *expired_silver_dates})
    )
