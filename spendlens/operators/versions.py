"""Deduplication of ad-days to their current version.

An ad-day can be ingested several times: as intraday metrics, a restatement, a refund, or a
duplicate. The most recently ingested row is current. Ties are broken by metrics descending, then
labels ascending, so the result is deterministic regardless of read order.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.schema import AD_DAY_KEY, COUNTERS, LABELS

PRECEDENCE_COLUMNS = ("ingested_at", "spend", *COUNTERS, *LABELS)

# These determine validity, the KPIs and the flag; they follow ingested_at in PRECEDENCE_COLUMNS.
METRIC_COLUMNS = ("spend", "impressions", "clicks", "conversions")

# Represents a null date. Epoch days are 32-bit, so this cannot collide with a real date.
_NULL_DAY_SENTINEL = 2**32


def _rank(
    columns: Sequence[str],
    *extra_keys: str,
    key: Sequence[str] = AD_DAY_KEY,
    then_by: str | None = None
) -> Column:
    """Rank each ad-day's rows by precedence, with the current version ranked 1."""
    sort_order = [
        F.asc_nulls_last(name) if name in LABELS else F.desc_nulls_last(name)
        for name in PRECEDENCE_COLUMNS
        if name in columns
    ]
    sort_order += [then_by] if then_by else []
    return F.row_number().over(
        Window.partitionBy(*key, *extra_keys).orderBy(*sort_order)
    )


def _keep_first(df: DataFrame, rank: Column) -> DataFrame:
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def current_versions(
    df: DataFrame, then_by: str | None = None, day_first: bool = False
) -> DataFrame:
    """Deduplicate to one row per ad and day, treating null dates as equal.

    Records without `ingested_at`, such as a single pull, are treated as equally recent. Spark keeps
    only the top-ranked row per ad-day in each input task before shuffling, so heavily duplicated
    keys do not skew the shuffle. Any remaining ties are broken by the lowest value in the
    `then_by` column.

    By default, tasks sort by ad so that rows with the same labels are adjacent and compress well.
    Use `day_first` for results that are not written, as long shared ID prefixes are slow to sort.
    """
    key = ("date", "ad_id") if day_first else AD_DAY_KEY
    return _keep_first(df, _rank(df.columns, key=key, then_by=then_by))


def is_current_version(columns: Sequence[str]) -> Column:
    """Flag the rows that `current_versions` keeps. All rows of an ad-day go to a single task."""
    return _rank(columns) == 1


def current_values(bronze_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return the key and `columns` of each current version, pruning unneeded columns.

    Rows that tie through the last requested column in `PRECEDENCE_COLUMNS` match on all requested
    columns, so later tie-breakers need not be scanned or shuffled. The optimizer cannot infer this.
    """
    requested_cols = list(columns)
    ranking_cols = PRECEDENCE_COLUMNS[
        : max(PRECEDENCE_COLUMNS.index(name) for name in requested_cols) + 1
    ]
    current_df = current_versions(
        bronze_df.select(*AD_DAY_KEY, *ranking_cols), day_first=True
    )
    return current_df.select(*AD_DAY_KEY, *requested_cols)


def version_metrics_struct() -> Column:
    """Build a struct of ingestion time and metrics whose `max` belongs to the current version."""
    return F.struct("ingested_at", *METRIC_COLUMNS)


def mark_current(bronze_df: DataFrame) -> DataFrame:
    """Add an `is_current` column that is true for exactly one row per ad-day.

    Rows are first ranked within their input partition. Only the top row from each is ranked
    globally, while the rest stay distributed, so no single task receives all rows of a hot key.
    """
    columns = bronze_df.columns
    tagged_df = bronze_df.withColumn("_heat", F.spark_partition_id())
    tagged_df = tagged_df.withColumn(
        "_lost_in", F.when(_rank(columns, "_heat") > 1, F.col("_heat"))
    )
    is_current = F.col("_lost_in").isNull() & (_rank(columns, "_lost_in") == 1)
    return tagged_df.select(*columns, is_current.alias("is_current"))


def compact(bronze_df: DataFrame, is_clustered: bool = False) -> DataFrame:
    """Return the uncleaned current version of each ad-day, with its version count.

    The window, aggregation and join are all keyed on a non-null epoch day. Both sides of the join
    are therefore co-partitioned, and the wide rows are shuffled only once.

    Set `is_clustered` if each ad-day's rows are already in one partition, to count them locally.
    """
    if is_clustered:
        counted_df = bronze_df.withColumn(
            "versions", F.count("*").over(Window.partitionBy(*AD_DAY_KEY))
        )
        return current_versions(counted_df)
    keyed_df = bronze_df.withColumn(
        "_day", F.coalesce(F.unix_date("date"), F.lit(_NULL_DAY_SENTINEL))
    )
    counts_df = keyed_df.groupBy("ad_id", "_day").agg(F.count("*").alias("versions"))
    current_df = _keep_first(keyed_df, _rank(bronze_df.columns, key=("ad_id", "_day")))
    return current_df.join(counts_df.hint("merge"), ["ad_id", "_day"]).select(
        *bronze_df.columns, "versions"
    )
