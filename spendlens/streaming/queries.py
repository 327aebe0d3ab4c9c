"""Predefined streaming queries over an input data directory.

Each replays a table through its streaming job in several batches, restarting between batches, and
returns the job's output table from a scratch warehouse.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators.versions import METRIC_COLUMNS
from spendlens.schema import AD_DAY_KEY, BRONZE_COLUMNS
from spendlens.sources import deliveries
from spendlens.sources.warehouse import Warehouse
from spendlens.streaming import writers
from spendlens.streaming.replay import StreamJob, replay
from spendlens.streaming.trend import METADATA_COLUMNS

_UNLABELLED_COLUMNS = (*AD_DAY_KEY, "ingested_at", *METRIC_COLUMNS)


def _replay_landed_records(
    spark: SparkSession,
    data_dir: str,
    job: StreamJob,
    columns: Sequence[str] = _UNLABELLED_COLUMNS,
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    replay(
        job,
        warehouse,
        deliveries.landed(spark, data_dir).select(*columns),
        "ingested_at",
    )
    return warehouse


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming JSON export lines to bronze with exactly-once semantics."""
    warehouse = Warehouse.scratch(spark)
    replay(
        writers.bronze_writer,
        warehouse,
        deliveries.read_json_lines(spark, data_dir),
        "received_at",
    )
    return warehouse.read(writers.LIVE_BRONZE).drop("batch_id")


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert records into silver, handling restatements, refunds and late-arriving data."""
    warehouse = _replay_landed_records(
        spark, data_dir, writers.silver_writer, BRONZE_COLUMNS
    )
    return warehouse.read(writers.LIVE_SILVER)


def stream_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily trend incrementally, retracting metrics that are later restated."""
    warehouse = _replay_landed_records(spark, data_dir, writers.trend_writer)
    return warehouse.read(writers.LIVE_TREND).drop(*METADATA_COLUMNS)


def stream_waste_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when an ad-day is non-performing, and retract it if that changes."""
    return _replay_landed_records(spark, data_dir, writers.alerts_writer).read(
        writers.WASTE_ALERTS
    )


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor hourly ingestion volume, late rows and invalid rows."""
    return _replay_landed_records(spark, data_dir, writers.monitor_writer).read(
        writers.LOAD_MONITOR
    )
