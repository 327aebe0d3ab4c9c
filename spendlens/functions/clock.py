"""Truncate timestamps to UTC days and hours, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.functions.exact import ColumnOrName

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    epoch_hours = F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_HOUR)
    return F.timestamp_seconds(epoch_hours * _SECONDS_PER_HOUR)
