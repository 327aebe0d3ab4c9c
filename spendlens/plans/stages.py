"""The three refresh stages. Each can be run or rerun independently and reports its row counts."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.exact import finite_or_null, money_sum
from spendlens.functions.kpis import DEFAULT_RULE, WasteRule
from spendlens.operators.cleaning import build_silver
from spendlens.operators.layout import repartition_by_ad_day
from spendlens.operators.reports import (
    CAMPAIGN_GROUP,
    NON_PERFORMING_ADS,
    REPORTS,
    build_report,
)
from spendlens.operators.subtotals import REPORTED_COUNTERS, subtotals
from spendlens.schema import FLAG
from spendlens.session import run_concurrently
from spendlens.sources.partitioned import PartitionedTable
from spendlens.sources.records import build_bronze
from spendlens.sources.warehouse import Warehouse

BRONZE = "bronze_ads"
SILVER = "silver_ads"
CAMPAIGN_DAYS = "campaign_day_sums"
TABLES = (BRONZE, SILVER, *REPORTS)

Counts = dict[str, int]

log = logging.getLogger(__name__)


def log_stage_counts(stage: str, **counts: int) -> Counts:
    """Log a finished stage's row counts and return them."""
    log.info("%s finished: %s", stage, counts)
    return counts


def publish_bronze(
    warehouse: Warehouse, records: DataFrame, run_time: datetime
) -> Counts:
    """Write typed records to the bronze table. A type mismatch or null id fails the stage."""
    metrics = warehouse.publish(BRONZE, build_bronze(records, run_time))
    return log_stage_counts("bronze", bronze_rows=metrics["rows"])


def publish_silver(
    warehouse: Warehouse,
    bronze: DataFrame,
    run_time: datetime,
    rule: WasteRule = DEFAULT_RULE,
    by_date: bool = False,
) -> Counts:
    """Clean a full bronze snapshot and write it to the silver table.

    `by_date` partitions the table by reporting date, so merges and backfills rewrite only affected
    partitions. Either way there is one shuffle, unless `repartition_by_ad_day` detects a skewed ad.
    """
    repartitioned = repartition_by_ad_day(bronze, by_date)
    silver = build_silver(repartitioned.records, run_time, rule)
    if by_date:
        table = PartitionedTable(warehouse, SILVER)
        metrics = table.publish(silver, is_clustered=True, flagged=F.count_if(FLAG))
    else:
        metrics = warehouse.publish(SILVER, silver, flagged=F.count_if(FLAG))
    return log_stage_counts(
        "silver",
        bronze_rows=repartitioned.rows_read,
        silver_rows=metrics["rows"],
        flagged_rows=metrics["flagged"],
    )


def campaign_day_sums(silver: DataFrame) -> DataFrame:
    """Compute the daily campaign subtotals that merges use to update the three summary reports."""
    return subtotals(silver, *CAMPAIGN_GROUP, "date")


def publish_reports(
    warehouse: Warehouse,
    run_time: datetime,
    report_names: Sequence[str] = REPORTS,
    where: Column | str = "true",
) -> Counts:
    """Publish gold reports from a single stored silver snapshot, optionally filtered by `where`.

    If silver is partitioned by date, so is the non-performing report, and `campaign_day_sums` is
    stored alongside the reports. A merge then reads and writes only the affected partitions.
    """
    silver = warehouse.read(SILVER).filter(where)
    by_date = PartitionedTable(warehouse, SILVER).has_layout()

    def publish_table(name: str) -> dict[str, Any]:
        if name == CAMPAIGN_DAYS:
            return PartitionedTable(warehouse, name).publish(campaign_day_sums(silver))
        report = build_report(name, silver, run_time)
        if by_date and name == NON_PERFORMING_ADS:
            return PartitionedTable(warehouse, name).publish(report)
        metric_exprs = (
            {"silver_rows": F.sum("total_ads")} if "total_ads" in report.columns else {}
        )
        return warehouse.publish(name, report, **metric_exprs)

    results = run_concurrently(
        warehouse.spark, publish_table, [*report_names, *[CAMPAIGN_DAYS] * by_date]
    )
    silver_counts = [
        metrics["silver_rows"] or 0
        for metrics in results.values()
        if "silver_rows" in metrics
    ]
    counts = {f"{name}_rows": results[name]["rows"] for name in report_names}
    return log_stage_counts(
        "gold",
        silver_rows=silver_counts[0] if silver_counts else silver.count(),
        **counts,
    )


def control_totals(
    warehouse: Warehouse,
    table_names: Sequence[str],
    counters: Sequence[str] = REPORTED_COUNTERS,
    with_dates: bool = False,
) -> DataFrame:
    """Compute the row count, spend and counter totals of registered tables for reconciliation.

    `with_dates` adds each table's minimum and maximum date, or nulls if it has no dates.
    """
    agg_exprs = [
        F.count("*").alias("row_count"),
        money_sum(finite_or_null("spend")).alias("spend"),
        *(F.sum(counter).alias(counter) for counter in counters),
    ]
    if with_dates:
        agg_exprs += [
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        ]

    def aggregate_table(name: str) -> DataFrame:
        df = warehouse.read(name)
        if "date" not in df.columns:
            df = df.withColumn("date", F.lit(None).cast("date"))
        unprefixed_columns = [
            c.removeprefix("total_").removeprefix("daily_") for c in df.columns
        ]
        return df.toDF(*unprefixed_columns).agg(
            F.lit(name).alias("table_name"), *agg_exprs
        )

    return reduce(DataFrame.unionByName, map(aggregate_table, table_names))
