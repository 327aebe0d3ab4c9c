"""Predefined, read-only silver and gold queries over a directory of deliveries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import changes, cleaning, glances
from spendlens.operators.partitions import in_partitions, partition_values
from spendlens.schema import AD_DAY_KEY, FLAG
from spendlens.sources import deliveries
from spendlens.sources.deliveries import RUN_TIME


def _read_landed_for_pull_dates(pull: DataFrame, data_dir: str) -> DataFrame:
    bronze = deliveries.landed(pull.sparkSession, data_dir)
    return bronze.filter(in_partitions(partition_values(pull)))


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a run reads, keeps after each cleaning step, and flags."""
    return cleaning.count_rows_by_step(deliveries.landed(spark, data_dir))


def kpi_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic ten-row preview of silver's KPI columns."""
    return glances.preview_kpis(deliveries.landed(spark, data_dir))


def top_non_performing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten non-performing ad-days with the highest spend."""
    return glances.top_non_performing(deliveries.landed(spark, data_dir))


def latest_days(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the daily trend for the five latest dates that have data."""
    return glances.latest_days(deliveries.landed(spark, data_dir), run_time)


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ad-days the latest pull inserts, updates or deletes, with old and new flags."""
    pull = deliveries.pull(spark, data_dir)
    return changes.build_change_feed(
        cleaning.build_silver(_read_landed_for_pull_dates(pull, data_dir)), pull
    )


def pull_omissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existing ad-days missing from the latest pull, which a backfill from it would lose."""
    pull = deliveries.pull(spark, data_dir)
    silver = cleaning.build_narrow_silver(
        _read_landed_for_pull_dates(pull, data_dir), "campaign_id"
    )
    return changes.find_omitted_rows(
        silver.select(*AD_DAY_KEY, "campaign_id", "spend", FLAG), pull
    )
