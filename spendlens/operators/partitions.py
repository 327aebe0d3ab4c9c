"""Filter and rebalance rows by a partition column, usually the reporting date."""

from collections.abc import Collection
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def partition_values(df: DataFrame, column: str = "date") -> list[Any]:
    """Collect a partition column's distinct values, including null; one per day, not per row."""
    return [row[0] for row in df.select(column).distinct().collect()]


def _literal(value: Any) -> Column:
    # `F.lit` fails on dates before the year 1000, such as the placeholder 0001-01-01.
    return (
        F.lit(value.isoformat()).cast("date")
        if isinstance(value, date)
        else F.lit(value)
    )


def in_partitions(values: Collection[Any], column: str = "date") -> Column:
    """Build a predicate on literal values, enabling partition pruning and row group skipping."""
    matches = F.col(column).isin(
        [_literal(value) for value in values if value is not None]
    )
    return matches | F.col(column).isNull() if None in values else matches


def outside_partitions(values: Collection[Any], column: str = "date") -> Column:
    """Build the null-safe negation of `in_partitions`."""
    return ~in_partitions(values, column).eqNullSafe(True)


def rebalance_by_partition(df: DataFrame, column: str = "date") -> DataFrame:
    """Co-locate each partition's rows so that it is written as few, well-sized files.

    Unlike `repartition`, the hint lets adaptive query execution split a skewed date across tasks.
    """
    return df.hint("rebalance", column)
