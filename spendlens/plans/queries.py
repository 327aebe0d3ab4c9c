"""Preconfigured runs of the publishing jobs over an input data directory.

Each run publishes to a new scratch warehouse in the cluster's shared directory and reads the
result back. To publish to your own tables, call the jobs directly or use the
command line.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.exact import money_sum
from spendlens.operators import changes, cleaning, layout, reports
from spendlens.operators.partitions import in_partitions
from spendlens.operators.reports import (
    CAMPAIGN_SUMMARY,
    DAILY_TREND,
    KPI_SUMMARY,
    NON_PERFORMING_ADS,
    REPORTS,
)
from spendlens.plans import drill, incremental, ingest, retention, stages, star_schema
from spendlens.plans.catalog_reports import daily_waste_share
from spendlens.plans.refresh import refresh
from spendlens.plans.stages import BRONZE, SILVER
from spendlens.schema import FLAG, SILVER_COLUMNS
from spendlens.sources import deliveries, exports
from spendlens.sources.deliveries import MERGE_TIME, RETENTION_DATE, RUN_TIME
from spendlens.sources.records import combine_into_bronze
from spendlens.sources.warehouse import Warehouse


def _publish_and_read(name: str, df: DataFrame) -> DataFrame:
    warehouse = Warehouse.scratch(df.sparkSession)
    warehouse.publish(name, df)
    return warehouse.read(name)


def _create_warehouse_with_silver(
    spark: SparkSession, data_dir: str, run_time: datetime, by_date: bool = False
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    stages.publish_silver(
        warehouse, deliveries.landed(spark, data_dir), run_time, by_date=by_date
    )
    return warehouse


def _publish_and_read_report(
    spark: SparkSession, data_dir: str, run_time: datetime, name: str
) -> DataFrame:
    warehouse = _create_warehouse_with_silver(spark, data_dir, run_time)
    stages.publish_reports(warehouse, run_time, [name])
    return warehouse.read(name)


def _combine_history_and_pull(
    spark: SparkSession, data_dir: str, run_time: datetime
) -> DataFrame:
    history_df = deliveries.landed(spark, data_dir)
    pull_df = deliveries.pull(spark, data_dir)
    return combine_into_bronze([history_df, pull_df], run_time)


def bronze_ingest(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the latest pull into bronze, with schema validation and an ingestion timestamp."""
    warehouse = Warehouse.scratch(spark)
    stages.publish_bronze(warehouse, deliveries.pull(spark, data_dir), run_time)
    return warehouse.read(BRONZE)


def bronze_ingest_csv(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the CSV exports into the bronze table, quarantining invalid lines."""
    warehouse = Warehouse.scratch(spark)
    parsed_df = exports.parse_csv(deliveries.read_csv_lines(spark, data_dir))
    ingest.ingest_lines(warehouse, parsed_df, run_time)
    return warehouse.read(BRONZE)


def bronze_ingest_json(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the JSON Lines exports into the bronze table, quarantining invalid lines."""
    warehouse = Warehouse.scratch(spark)
    parsed_df = exports.parse_json(deliveries.read_json_lines(spark, data_dir))
    ingest.ingest_lines(warehouse, parsed_df, run_time)
    return warehouse.read(BRONZE)


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid export lines with their source and rejection reason for later repair."""
    warehouse = Warehouse.scratch(spark)
    ingest.publish_quarantine(
        warehouse, deliveries.read_parsed_exports(spark, data_dir)
    )
    return warehouse.read(ingest.QUARANTINE).drop("received_at")


def export_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover lines quarantined only for value formatting, such as "$1,204.10"."""
    warehouse = Warehouse.scratch(spark)
    ingest.publish_quarantine(
        warehouse, deliveries.read_parsed_exports(spark, data_dir)
    )
    ingest.recover_quarantined(warehouse)
    return warehouse.read(ingest.RECOVERED)


def export_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load export files all or nothing, and tell for each file what became of it."""
    parsed_df = deliveries.read_parsed_exports(spark, data_dir)
    return ingest.ingest_clean_files(Warehouse.scratch(spark), parsed_df)


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the ingested history to the current version of each ad-day."""
    return _publish_and_read(
        "bronze_compacted", layout.compact_by_ad(deliveries.landed(spark, data_dir))
    )


def silver_build(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Publish silver: one valid row per ad and day, with five KPIs and the non-performing flag."""
    return _create_warehouse_with_silver(spark, data_dir, run_time).read(SILVER)


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every bronze row dropped during cleaning, with its rejection reason, for auditing."""
    return _publish_and_read(
        "silver_rejects", cleaning.get_rejected_rows(deliveries.landed(spark, data_dir))
    )


def gold_campaign_summary(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Publish totals, mean KPIs and estimated wasted spend per campaign and objective."""
    return _publish_and_read_report(spark, data_dir, run_time, CAMPAIGN_SUMMARY)


def gold_non_performing_ads(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Publish the non-performing ad-days and return them sorted by spend descending."""
    return reports.sort_by_spend_desc(
        _publish_and_read_report(spark, data_dir, run_time, NON_PERFORMING_ADS)
    )


def gold_daily_trend(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Publish daily spend, counters and mean click-through rate."""
    return reports.sort_by_date(
        _publish_and_read_report(spark, data_dir, run_time, DAILY_TREND)
    )


def gold_kpi_summary(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Publish the one-row snapshot of overall spend, KPIs and wasted spend."""
    return _publish_and_read_report(spark, data_dir, run_time, KPI_SUMMARY)


def gold_publish(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Publish all four reports from one silver snapshot and return their control totals."""
    warehouse = _create_warehouse_with_silver(spark, data_dir, run_time)
    stages.publish_reports(warehouse, run_time)
    return stages.control_totals(warehouse, REPORTS)


def catalog_daily_waste_share(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Publish two reports and query them with SQL for the wasted share of each day's spend."""
    warehouse = _create_warehouse_with_silver(spark, data_dir, run_time)
    stages.publish_reports(warehouse, run_time, [DAILY_TREND, NON_PERFORMING_ADS])
    return daily_waste_share(warehouse)


def full_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Refresh all six tables from history and the latest pull, and return their control totals."""
    warehouse = Warehouse.scratch(spark)
    refresh(warehouse, _combine_history_and_pull(spark, data_dir, run_time), run_time)
    return stages.control_totals(warehouse, stages.TABLES, ["impressions"])


def refresh_restart(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run a recovery drill: yesterday's refresh succeeds, today's fails midway and is resumed."""
    warehouse = Warehouse.scratch(spark)
    refresh(warehouse, deliveries.landed(spark, data_dir), run_time - timedelta(days=1))
    return drill.run_restart_drill(
        warehouse, _combine_history_and_pull(spark, data_dir, run_time), run_time
    )


def refresh_from_exports(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the daily refresh from mixed CSV and JSON exports and return the campaign report."""
    warehouse = Warehouse.scratch(spark)
    ingest.refresh_from_lines(
        warehouse, deliveries.read_parsed_exports(spark, data_dir), run_time
    )
    return warehouse.read(CAMPAIGN_SUMMARY)


def snapshot_overwrite(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Overwrite the silver table's data and schema with the narrow KPI view of the latest pull."""
    warehouse = _create_warehouse_with_silver(spark, data_dir, run_time)
    replaced_rows = warehouse.read(SILVER).count()
    pull_df = layout.repartition_by_ad_day(deliveries.pull(spark, data_dir)).records
    kpi_df = reports.kpi_view(cleaning.build_silver(pull_df, run_time))
    stages.log_stage_counts(
        "overwrite", replaced_rows=replaced_rows, **warehouse.publish(SILVER, kpi_df)
    )
    return warehouse.read(SILVER)


def silver_upsert(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    merge_time: datetime = MERGE_TIME,
) -> DataFrame:
    """Merge the latest pull, including restatements and refunds, into the silver table."""
    warehouse = _create_warehouse_with_silver(spark, data_dir, run_time, by_date=True)
    incremental.merge_pull(warehouse, deliveries.pull(spark, data_dir), merge_time)
    return warehouse.read(SILVER).select(*SILVER_COLUMNS)


def campaign_summary_incremental(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    merge_time: datetime = MERGE_TIME,
) -> DataFrame:
    """Incrementally refresh the campaign report, updating only the rows affected by the pull."""
    warehouse = _create_warehouse_with_silver(spark, data_dir, run_time, by_date=True)
    stages.publish_reports(warehouse, run_time, [CAMPAIGN_SUMMARY])
    pull_df = deliveries.pull(spark, data_dir)
    incremental.merge_pull_and_reports(
        warehouse, pull_df, merge_time, names=[CAMPAIGN_SUMMARY]
    )
    return warehouse.read(CAMPAIGN_SUMMARY)


def reports_incremental(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    merge_time: datetime = MERGE_TIME,
) -> DataFrame:
    """Merge the latest pull into silver and all four reports, and return report control totals."""
    warehouse = _create_warehouse_with_silver(spark, data_dir, run_time, by_date=True)
    stages.publish_reports(warehouse, run_time)
    incremental.merge_pull_and_reports(
        warehouse, deliveries.pull(spark, data_dir), merge_time
    )
    return stages.control_totals(warehouse, REPORTS)


def date_backfill(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Overwrite the silver partitions for the pull's dates; return control totals for every day."""
    warehouse = _create_warehouse_with_silver(spark, data_dir, run_time, by_date=True)
    backfilled_dates = incremental.backfill_days(
        warehouse, deliveries.pull(spark, data_dir), run_time
    )
    return (
        warehouse.read(SILVER)
        .groupBy("date")
        .agg(
            in_partitions(backfilled_dates).eqNullSafe(True).alias("replaced"),
            F.count("*").alias("row_count"),
            F.count_if(FLAG).alias("flagged_rows"),
            money_sum("spend").alias("spend"),
        )
    )


def reports_backfill(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    backfill_time: datetime = MERGE_TIME,
) -> DataFrame:
    """Backfill the pull's dates in silver and all four reports; return report control totals."""
    warehouse = _create_warehouse_with_silver(spark, data_dir, run_time, by_date=True)
    stages.publish_reports(warehouse, run_time)
    pull_df = deliveries.pull(spark, data_dir)
    incremental.backfill_days_and_reports(warehouse, pull_df, backfill_time)
    return stages.control_totals(warehouse, REPORTS)


def window_retention(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RETENTION_DATE,
    window_days: int = 90,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Apply rolling retention to all six tables, archive old records, and return control totals."""
    warehouse = Warehouse.scratch(spark)
    counts = refresh(
        warehouse, _combine_history_and_pull(spark, data_dir, run_time), run_time
    )
    retention.apply_retention(warehouse, run_date, run_time, window_days)

    table_names = [retention.ARCHIVE, *stages.TABLES]
    initial_counts = [
        counts.get(f"{name}_rows", 0)
        for name in (table_names[0], "bronze", "silver", *REPORTS)
    ]
    rows_before = F.map_from_arrays(F.lit(table_names), F.lit(initial_counts))[
        F.col("table_name")
    ].cast("long")
    totals_df = stages.control_totals(
        warehouse, table_names, ["impressions"], with_dates=True
    )
    return totals_df.select(
        "table_name", rows_before.alias("rows_before"), *totals_df.columns[1:]
    )


def star_schema_publish(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    merge_time: datetime = MERGE_TIME,
) -> DataFrame:
    """Publish silver as fact and dimension tables whose keys stay stable when a pull is merged."""
    warehouse = _create_warehouse_with_silver(spark, data_dir, run_time)
    star_schema.publish_star_schema(warehouse)
    silver_df = warehouse.read(SILVER)
    pull_df = deliveries.pull(spark, data_dir)
    warehouse.publish(
        SILVER, changes.apply_pull_to_affected_days(silver_df, pull_df, merge_time)
    )
    star_schema.publish_star_schema(warehouse)
    return star_schema.read_star_schema(warehouse)
