"""Incremental table updates between full refreshes.

These jobs require silver to be partitioned by date (`publish_silver(..., by_date=True)`). They
read and rewrite only the silver partitions whose dates appear in the pull. The jobs are idempotent:
rerunning an interrupted job completes it, and rerunning a completed job changes nothing.

If a pull's records have an `ingested_at`, the latest version of each ad-day is used.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from spendlens.functions.kpis import DEFAULT_RULE, WasteRule
from spendlens.operators import reports
from spendlens.operators.changes import merge_by_date
from spendlens.operators.cleaning import build_silver, add_audit_timestamp
from spendlens.operators.joins import MAX_BROADCAST_KEYS, join_on, prefilter_by_keys
from spendlens.operators.layout import repartition_by_ad_day
from spendlens.operators.partitions import (
    rebalance_by_partition,
    outside_partitions,
    partition_values,
)
from spendlens.operators.reports import (
    CAMPAIGN_GROUP,
    DAILY_TREND,
    KPI_SUMMARY,
    NON_PERFORMING_ADS,
    REPORTS,
)
from spendlens.operators.subtotals import roll_up
from spendlens.plans.stages import CAMPAIGN_DAYS, SILVER, campaign_day_sums
from spendlens.session import run_concurrently
from spendlens.sources.partitioned import PartitionedTable, StagedChange
from spendlens.sources.records import build_bronze
from spendlens.sources.warehouse import Warehouse


def merge_pull(
    warehouse: Warehouse,
    pull: DataFrame,
    merge_time: datetime,
    rule: WasteRule = DEFAULT_RULE,
) -> list[date | None]:
    """Apply a pull's inserts, updates and deletes to silver and return the rewritten dates."""
    pull = build_bronze(pull, merge_time)
    silver_table = PartitionedTable(warehouse, SILVER).recover()
    dates = partition_values(pull)
    merge_result = merge_by_date(silver_table.read(dates), pull, merge_time, rule)
    silver_table.rewrite(dates, merge_result.rows, is_clustered=True)
    return dates


def backfill_days(
    warehouse: Warehouse,
    pull: DataFrame,
    run_time: datetime,
    rule: WasteRule = DEFAULT_RULE,
) -> list[date | None]:
    """Rebuild silver for the pull's dates using only the pull, and return those dates."""
    pull = build_bronze(pull, run_time)
    silver_table = PartitionedTable(warehouse, SILVER).recover()
    dates = partition_values(pull)
    silver_table.replace(
        dates,
        build_silver(repartition_by_ad_day(pull, by_date=True).records, run_time, rule),
    )
    return dates


def merge_pull_and_reports(
    warehouse: Warehouse,
    pull: DataFrame,
    merge_time: datetime,
    rule: WasteRule = DEFAULT_RULE,
    names: Sequence[str] = REPORTS,
    broadcast_limit: int = MAX_BROADCAST_KEYS,
) -> list[date | None]:
    """Merge a pull as in `merge_pull` and refresh the affected report rows.

    The affected rows are the pull's campaign groups, its dates, and the overall summary row. Other
    rows keep their values and audit timestamp. Missing reports are built in full. Existing reports
    must already be up to date, so republish them after any job that changes only silver.

    The merged partitions are staged first, along with the affected groups. All later writes are
    derived from the staged data, so the next merge can complete an interrupted one.
    """
    resume_interrupted_merge(warehouse, merge_time, names, broadcast_limit)
    pull = build_bronze(pull, merge_time)
    silver_table = PartitionedTable(warehouse, SILVER)
    dates = partition_values(pull)
    merge_result = merge_by_date(silver_table.read(dates), pull, merge_time, rule)
    staged = silver_table.stage(
        dates, merge_result.rows, notes=merge_result.touched_groups
    )
    _apply_staged_change(silver_table, staged, merge_time, names, broadcast_limit)
    return dates


def backfill_days_and_reports(
    warehouse: Warehouse,
    pull: DataFrame,
    run_time: datetime,
    rule: WasteRule = DEFAULT_RULE,
) -> list[date | None]:
    """Backfill as in `backfill_days` and refresh the reports as in `merge_pull_and_reports`.

    A group is affected if it has a row on any of the pull's dates, before or after the backfill.
    """
    resume_interrupted_merge(warehouse, run_time)
    pull = build_bronze(pull, run_time)
    silver_table = PartitionedTable(warehouse, SILVER)
    dates = partition_values(pull)
    rebuilt_df = build_silver(
        repartition_by_ad_day(pull, by_date=True).records, run_time, rule
    )
    old_groups_df, new_groups_df = (
        df.select(*CAMPAIGN_GROUP) for df in (silver_table.read(dates), rebuilt_df)
    )
    staged = silver_table.stage(
        dates, rebuilt_df, notes=old_groups_df.union(new_groups_df).distinct()
    )
    _apply_staged_change(silver_table, staged, run_time, REPORTS, MAX_BROADCAST_KEYS)
    return dates


def resume_interrupted_merge(
    warehouse: Warehouse,
    run_time: datetime,
    names: Sequence[str] = REPORTS,
    broadcast_limit: int = MAX_BROADCAST_KEYS,
) -> None:
    """Apply any staged change left by an interrupted job to silver and the reports."""
    silver_table = PartitionedTable(warehouse, SILVER)
    if pending_change := silver_table.staged():
        _apply_staged_change(
            silver_table, pending_change, run_time, names, broadcast_limit
        )


def _apply_staged_change(
    silver_table: PartitionedTable,
    staged: StagedChange,
    run_time: datetime,
    names: Sequence[str],
    broadcast_limit: int,
) -> None:
    """Update derived tables first and silver last, since its swap discards the staged change."""
    warehouse = silver_table.warehouse

    def update_summary(name: str) -> None:
        warehouse.publish(
            name,
            _build_incremental_summary(
                warehouse, name, staged, run_time, broadcast_limit
            ),
        )

    partitioned_tables = {CAMPAIGN_DAYS} | ({NON_PERFORMING_ADS} & set(names))
    run_concurrently(
        warehouse.spark,
        lambda name: _replace_merged_partitions(silver_table, name, staged),
        partitioned_tables,
    )
    run_concurrently(warehouse.spark, update_summary, set(names) - partitioned_tables)
    silver_table.swap_in(staged)


def _replace_merged_partitions(
    silver_table: PartitionedTable, name: str, staged: StagedChange
) -> None:
    """Overwrite the affected partitions of a table derived from silver per date."""

    def build_derived_rows(silver_df: DataFrame) -> DataFrame:
        if name == CAMPAIGN_DAYS:
            return campaign_day_sums(silver_df)
        return reports.build_report(name, silver_df)

    target_table = PartitionedTable(silver_table.warehouse, name)
    derived_df = build_derived_rows(staged.rows)
    if target_table.can_hold(derived_df):
        target_table.replace(staged.values, rebalance_by_partition(derived_df))
    else:
        unchanged_df = silver_table.read().filter(outside_partitions(staged.values))
        target_table.publish(derived_df.unionByName(build_derived_rows(unchanged_df)))


def _build_incremental_summary(
    warehouse: Warehouse,
    name: str,
    staged: StagedChange,
    merge_time: datetime,
    broadcast_limit: int,
) -> DataFrame:
    """Build a summary report, recomputing the rows affected by the merge from the subtotals."""
    subtotals_table = PartitionedTable(warehouse, CAMPAIGN_DAYS)

    def summarize(subtotals_df: DataFrame) -> DataFrame:
        if name == KPI_SUMMARY:
            summary_df = reports.build_overall_summary(subtotals_df)
        elif name == DAILY_TREND:
            summary_df = roll_up(subtotals_df, "date").select(
                "date", *reports.daily_metrics()
            )
        else:
            campaign_totals_df = roll_up(subtotals_df, *CAMPAIGN_GROUP)
            summary_df = campaign_totals_df.select(
                *CAMPAIGN_GROUP, *reports.campaign_metrics()
            )
        return add_audit_timestamp(summary_df, "updated_at", merge_time)

    if name == KPI_SUMMARY or not warehouse.exists(name):
        return summarize(subtotals_table.read())
    if name == DAILY_TREND:
        unchanged_df = warehouse.read(name).filter(outside_partitions(staged.values))
        return unchanged_df.unionByName(summarize(subtotals_table.read(staged.values)))
    affected_keys_df = staged.notes.select(*CAMPAIGN_GROUP)
    prefiltered_df = prefilter_by_keys(
        subtotals_table.read(),
        affected_keys_df,
        CAMPAIGN_GROUP,
        affected_keys_df.count(),
        broadcast_limit,
    )
    unchanged_df = join_on(
        warehouse.read(name), affected_keys_df, CAMPAIGN_GROUP, "left_anti"
    )
    return unchanged_df.unionByName(
        join_on(summarize(prefiltered_df), affected_keys_df, CAMPAIGN_GROUP)
    )
