"""Resolve conflicting values across rows by frequency."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.functions.exact import ColumnOrName, as_column


def most_frequent(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Aggregate: return the value with the highest precomputed `count`, or the smallest on a tie.

    Unlike `mode`, this buffers a single candidate per group regardless of cardinality.
    """
    return F.min(F.struct(-as_column(count), as_column(value).alias("value")))["value"]
