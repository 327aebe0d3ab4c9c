"""Running totals that scale to arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from spendlens.functions.exact import zero_if_null
from spendlens.operators.joins import join_on
from spendlens.session import checkpoint


def running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    amounts: Sequence[str],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add `<amount>_before` (the sum of preceding rows) and `<amount>_total` within each group.

    A plain window would sort each group in a single task. Instead, this range-partitions the rows,
    computes a cumulative sum within each partition, and adds the totals of preceding partitions as
    an offset. Only the offset window spans a whole group, and it reads one row per partition.

    `order` must uniquely identify each row within a group. The partitioned data is checkpointed
    because range boundaries are sampled and could change on recomputation.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*group, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_key = [*group, "_slice"]

    def sum_preceding(window: WindowSpec, name: str) -> Column:
        return zero_if_null(
            F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    group_window = Window.partitionBy(*group)
    offsets_df = (
        partitioned_df.groupBy(*partition_key)
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            *partition_key,
            *(
                sum_preceding(group_window.orderBy("_slice"), name).alias(f"_{name}")
                for name in amounts
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in amounts
            ),
        )
    )

    partition_window = Window.partitionBy(*partition_key).orderBy(*order)
    local_sums = {
        f"{name}_before": sum_preceding(partition_window, name) for name in amounts
    }
    global_sums = {
        f"{name}_before": F.col(f"_{name}") + F.col(f"{name}_before")
        for name in amounts
    }
    # Every partition has an offset. The left join is only there to preserve the rows' partitioning,
    # so they are not shuffled to the single task that holds a group's offsets.
    return (
        join_on(
            partitioned_df.withColumns(local_sums), offsets_df, partition_key, "left"
        )
        .withColumns(global_sums)
        .drop("_slice", *(f"_{name}" for name in amounts))
    )
