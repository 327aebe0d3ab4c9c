"""Repartition records once so that deduplication and writing need no further shuffle."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.operators.versions import compact, current_versions
from spendlens.schema import AD_DAY_KEY

# Approximate rows per task: the maximum bounds sort size, the minimum justifies task overhead.
MAX_TASK_ROWS = 500_000
MIN_TASK_ROWS = 20_000

# Fixed number of hash buckets for skew detection. A skewed ad shows up as an oversized bucket.
AD_BUCKETS = 1024

# Skip the pre-shuffle sort if an input partition exceeds this multiple of `MAX_TASK_ROWS`.
MAX_PRESORT_FACTOR = 3


class PartitionedRecords(NamedTuple):
    """Repartitioned records with all current versions preserved, and the input row count."""

    records: DataFrame
    rows_read: int


class _SizeStats(NamedTuple):
    rows: int
    has_huge_ad: bool
    has_huge_input_task: bool
    full_buckets: list[int]


def _ad_bucket() -> Column:
    return F.pmod(F.hash("ad_id"), F.lit(AD_BUCKETS))


def _collect_size_stats(records: DataFrame) -> _SizeStats:
    """Count the records and detect ads or input partitions too large to sort in one task."""
    bucket, task = F.col("bucket"), F.col("task")
    assignments = records.select(
        _ad_bucket().alias("bucket"), F.spark_partition_id().alias("task")
    )
    counts = assignments.groupingSets([[bucket], [task]], bucket, task).count()
    bucket_rows, task_rows = (
        F.when(key.isNotNull(), F.col("count")) for key in (bucket, task)
    )
    oversized_buckets_expr = F.collect_list(F.when(bucket_rows > MAX_TASK_ROWS, bucket))
    totals = counts.agg(
        F.sum(task_rows), F.max(bucket_rows), F.max(task_rows), oversized_buckets_expr
    )
    *sizes, oversized_buckets = totals.first()
    total_rows, largest_bucket_rows, largest_task_rows = (size or 0 for size in sizes)
    return _SizeStats(
        total_rows,
        has_huge_ad=largest_bucket_rows - total_rows // AD_BUCKETS > MAX_TASK_ROWS,
        has_huge_input_task=largest_task_rows > MAX_PRESORT_FACTOR * MAX_TASK_ROWS,
        full_buckets=oversized_buckets,
    )


def _task_count(records: DataFrame, stats: _SizeStats) -> int:
    cores = records.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(stats.rows / MAX_TASK_ROWS),
        min(cores, stats.rows // MIN_TASK_ROWS),
        1,
    )


def _deduplicate_and_rebalance(records: DataFrame, num_partitions: int) -> DataFrame:
    """Drop exact duplicates within each input partition and rebalance regardless of ad-day skew."""
    # Round-robin repartitioning would sort every input partition to keep retries deterministic.
    with_partition_id = records.withColumn("_task", F.spark_partition_id())
    return (
        with_partition_id.repartition(num_partitions, *with_partition_id.columns)
        .distinct()
        .drop("_task")
    )


def _deduplicate_skewed_buckets(
    records: DataFrame, stats: _SizeStats, then_by: str | None
) -> DataFrame:
    """Drop superseded versions from buckets that are too large for one task."""
    is_skewed = _ad_bucket().isin(stats.full_buckets)
    skewed = records.filter(is_skewed)
    if stats.has_huge_input_task:
        skewed = _deduplicate_and_rebalance(skewed, _task_count(records, stats))
    return records.filter(~is_skewed).unionByName(current_versions(skewed, then_by))


def _repartition_by_range(
    records: DataFrame, stats: _SizeStats, by_date: bool = False
) -> DataFrame:
    num_partitions = _task_count(records, stats)
    if by_date:
        return records.repartitionByRange(num_partitions, "date", "ad_id")
    # This sort only reduces shuffle size, which does not justify buffering a large row group.
    if not stats.has_huge_input_task:
        records = records.sortWithinPartitions(*AD_DAY_KEY)
    # Hash partitioning would scatter similar rows, hurting compression as partition count grows.
    return records.repartitionByRange(num_partitions, "ad_id")


def repartition_by_ad_day(
    records: DataFrame,
    by_date: bool = False,
    then_by: str | None = None,
    beside: DataFrame | None = None,
) -> PartitionedRecords:
    """Co-locate each ad-day's versions, scaling the partition count with the number of records.

    Records are range-partitioned by ad, so repeated ad attributes compress well in shuffles and
    files. With `by_date` they are range-partitioned by date and ad instead, so each task writes
    few, well-sized files to a date-partitioned table.

    Row counts are collected first to detect skew. If one ad is too large for a task, it is
    deduplicated separately beforehand, with `then_by` passed to `current_versions`. Rows in
    `beside`, at most one per ad-day, are repartitioned with the records and never dropped.
    """
    stats = _collect_size_stats(records)
    if stats.has_huge_ad:
        records = _deduplicate_skewed_buckets(records, stats, then_by)
    if beside is not None:
        records = records.unionByName(beside, allowMissingColumns=True)
        stats = stats._replace(rows=stats.rows + beside.count())
    return PartitionedRecords(
        _repartition_by_range(records, stats, by_date), stats.rows
    )


def compact_by_ad(bronze: DataFrame) -> DataFrame:
    """Range-partition by ad and `compact`, or compact directly if an ad is too large for a task."""
    stats = _collect_size_stats(bronze)
    if stats.has_huge_ad:
        return compact(bronze)
    return compact(_repartition_by_range(bronze, stats), is_clustered=True)
