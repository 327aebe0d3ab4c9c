"""Replay historical data through a streaming job, to backfill its tables or test a deployment."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spendlens.sources.warehouse import COMPRESSION, Warehouse

StreamJob = Callable[[DataFrame, Warehouse], DataStreamWriter]


def split_by_time(df: DataFrame, time_column: str, num_batches: int) -> list[DataFrame]:
    """Split `df` into `num_batches` equal time intervals. `time_column` must not contain nulls."""
    micros = F.unix_micros(time_column)
    min_ts, max_ts = (
        bound or 0 for bound in df.agg(F.min(micros), F.max(micros)).first()
    )
    interval = (max_ts - min_ts) // num_batches + 1
    bounds = [
        F.timestamp_micros(F.lit(min_ts + i * interval)) for i in range(num_batches + 1)
    ]
    ts = F.col(time_column)
    return [
        df.filter((ts >= start) & (ts < end)) for start, end in zip(bounds, bounds[1:])
    ]


def deliver_batch(
    job: StreamJob, warehouse: Warehouse, df: DataFrame, landing_folder: str
) -> None:
    """Append `df` to the landing folder, then resume the stream and process all available data."""
    df.write.mode("append").parquet(landing_folder, compression=COMPRESSION)
    stream = warehouse.spark.readStream.schema(df.schema).parquet(landing_folder)
    job(stream, warehouse).trigger(availableNow=True).start().awaitTermination()


def replay(
    job: StreamJob,
    warehouse: Warehouse,
    df: DataFrame,
    time_column: str,
    num_batches: int = 3,
) -> None:
    """Replay `df` through a streaming job, stopping and restarting the query between batches."""
    for batch_df in split_by_time(df, time_column, num_batches):
        deliver_batch(job, warehouse, batch_df, f"{warehouse.root}/_landing")
