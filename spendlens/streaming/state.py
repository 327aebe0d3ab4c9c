"""Streaming state for every ad-day a stream has processed.

An ad-day can be restated weeks later, so rows cannot be dropped by a watermark and keys cannot
expire. That much state is too large to hold on the executors, so it is stored in a table partitioned
by reporting date. Each batch looks up its own ad-days and appends a row for each one it changes,
which keeps shuffle and write volume proportional to the batch size. The row with the highest
`batch_id` is an ad-day's current state.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.joins import MAX_BROADCAST_KEYS, prefilter_by_keys
from spendlens.operators.partitions import (
    rebalance_by_partition,
    in_partitions,
    partition_values,
)
from spendlens.schema import AD_DAY_KEY
from spendlens.sources.partitioned import PartitionedTable

BATCH_ID = "batch_id"

_RECENCY_RANK_SQL = (
    f"row_number() OVER (PARTITION BY ad_id, date ORDER BY {BATCH_ID} DESC)"
)
# Range partitioning keeps a file's adjacent rows together, which improves compression.
_RANGE_PARTITION_HINT = "/*+ REPARTITION_BY_RANGE(date, ad_id) */"
_COMPACTED_BATCH_ID = -1
_MAX_BATCHES_PER_DAY = 200


def get_latest_records(df: DataFrame) -> DataFrame:
    """Return each ad-day's row from its latest batch, deduplicating replayed batches."""
    return (
        df.withColumn("recency", F.expr(_RECENCY_RANK_SQL))
        .filter("recency = 1")
        .drop("recency")
    )


@dataclass(frozen=True)
class AdDayState:
    """A declared state table with `ad_id`, `date`, `batch_id` and any stream-specific columns."""

    table: PartitionedTable
    compact_every: int = 24
    broadcast_limit: int = MAX_BROADCAST_KEYS

    def before(self, batch_id: int) -> DataFrame:
        """Return the rows of earlier batches, which are unaffected by replays of this batch."""
        return self.table.read().filter(F.col(BATCH_ID) < batch_id)

    def with_history(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Tag the batch's rows with its id and union them with the earlier rows of their ad-days.

        The result may include other ad-days from the same dates. Every `compact_every`-th batch
        compacts the table first.
        """
        self.table.recover()
        if batch_id and batch_id % self.compact_every == 0:
            self._compact(batch_id)

        tagged_df = batch_df.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
        date_stats = (
            batch_df.groupBy("date")
            .agg(F.count("*"), F.min("ad_id"), F.max("ad_id"))
            .collect()
        )
        if not date_stats:
            return tagged_df
        days, counts, min_ad_ids, max_ad_ids = zip(*date_stats)
        # Files are sorted by ad_id, so the range filter lets a small batch skip most of their pages.
        stored_df = self.table.read(days).filter(
            (F.col(BATCH_ID) < batch_id)
            & F.col("ad_id").between(min(min_ad_ids), max(max_ad_ids))
        )
        if sum(counts) > self.broadcast_limit:
            # Most rows in a large batch are for new dates, which have no state to look up.
            stored_days = partition_values(stored_df)
            batch_df = batch_df.filter(in_partitions(stored_days))
            counts = [count for day, count in zip(days, counts) if day in stored_days]
        history_df = prefilter_by_keys(
            stored_df, batch_df, AD_DAY_KEY, sum(counts), self.broadcast_limit
        )
        return tagged_df.unionByName(history_df.select(*tagged_df.columns))

    def add(self, changes_df: DataFrame, is_clustered: bool = False) -> None:
        """Append the new rows for the ad-days that a batch changed."""
        self.table.append(changes_df, "ad_id", is_clustered=is_clustered)

    def show_as(self, view_name: str, columns: list[str], condition: str) -> None:
        """Register a view of the latest rows matching `condition`. It and `columns` are SQL expressions."""
        warehouse = self.table.warehouse
        stored_sql = f"SELECT {_RANGE_PARTITION_HINT} * FROM {warehouse.own_sql_name(self.table.name)}"
        ranked_sql = f"SELECT *, {_RECENCY_RANK_SQL} AS recency FROM ({stored_sql})"
        warehouse.register_view(
            view_name,
            f"SELECT {', '.join(columns)} FROM ({ranked_sql}) WHERE recency = 1 AND {condition}",
        )

    def _compact(self, batch_id: int) -> None:
        """Drop superseded rows from partitions that have grown by a third or have too many files.

        These thresholds avoid rewriting a large partition for a few late-arriving rows.
        """
        n_batches = F.count_distinct(BATCH_ID)
        n_added = F.count_if(F.col(BATCH_ID) != _COMPACTED_BATCH_ID)
        is_due = (n_batches > 1) & (4 * n_added >= F.count("*")) | (
            n_batches > _MAX_BATCHES_PER_DAY
        )
        due_df = (
            self.before(batch_id)
            .groupBy("date")
            .agg(is_due.alias("is_due"))
            .filter("is_due")
        )
        if days := partition_values(due_df):
            latest_df = get_latest_records(
                self.table.read(days).filter(F.col(BATCH_ID) < batch_id)
            )
            latest_df = rebalance_by_partition(
                latest_df.withColumn(BATCH_ID, F.lit(_COMPACTED_BATCH_ID).cast("long"))
            )
            staged = self.table.stage(days, latest_df)
            sorted_df = staged.rows.sortWithinPartitions("date", "ad_id")
            self.table.swap_in(staged._replace(rows=sorted_df))
