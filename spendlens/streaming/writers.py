"""Stream writers for bronze, silver, the daily trend, waste alerts and the load monitor.

Each writer function returns a `DataStreamWriter` that checkpoints to the warehouse; choose a
trigger and call `start()`. Batch writes are idempotent, so a stream can be restarted after stopping
or failing at any point.

Silver, the trend and the alerts follow the same pattern: each batch is compared with the stream's
`AdDayState`, and the changed ad-days are appended to it. Silver and the alerts are views over the
latest state rows, while the trend is a table that applies each change as a delta.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spendlens.functions.clock import utc_day, utc_hour
from spendlens.functions.kpis import DEFAULT_RULE, WasteRule
from spendlens.operators import cleaning
from spendlens.operators.cleaning import is_valid, would_be_flagged
from spendlens.operators.layout import repartition_by_ad_day
from spendlens.operators.versions import current_versions, version_metrics_struct
from spendlens.plans.ingest import cached_lines
from spendlens.schema import AD_DAY_KEY, BRONZE_SCHEMA, CLEAN_COLUMNS
from spendlens.session import checkpoint, run_concurrently
from spendlens.sources import exports
from spendlens.sources.partitioned import PartitionedTable
from spendlens.sources.records import conform
from spendlens.sources.warehouse import Warehouse, empty_dataframe
from spendlens.streaming.state import BATCH_ID, AdDayState
from spendlens.streaming.trend import changed_versions, update_trend

LIVE_BRONZE = "live_bronze_ads"
LIVE_QUARANTINE = "live_export_quarantine"
LIVE_SILVER = "live_silver_ads"
LIVE_TREND = "live_daily_trend"
WASTE_ALERTS = "waste_alerts"
LOAD_MONITOR = "load_monitor"

# Versions are ranked by their raw counters, so the silver state stores null-filled ones separately.
_FILLED_COLUMN_NAMES = {name: f"filled_{name}" for name in cleaning.OPTIONAL_COUNTERS}

# View name -> (select expressions, filter on the latest state rows).
_VIEWS = {
    LIVE_SILVER: (
        [f"{_FILLED_COLUMN_NAMES.get(c, c)} AS {c}" for c in CLEAN_COLUMNS],
        "NOT is_deleted",
    ),
    WASTE_ALERTS: (
        [
            *AD_DAY_KEY,
            "raised_at",
            "version.ingested_at AS last_seen_at",
            "peak_spend",
            "alert_state",
        ],
        "raised_at IS NOT NULL",
    ),
}


def register_views(warehouse: Warehouse) -> None:
    """Register the live silver and alert views in a catalog where their streams have not run."""
    for name, definition in _VIEWS.items():
        state = AdDayState(PartitionedTable(warehouse, f"{name}_state"))
        if warehouse.exists(state.table.name):
            state.show_as(name, *definition)


def _writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    checkpoint_path = f"{warehouse.root}/_streams/{name}"
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(process_batch)


def _state(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    compute_changes: Callable[[DataFrame, int], DataFrame],
) -> AdDayState:
    """Declare the stream's state table with the output schema of `compute_changes`."""
    empty_df = empty_dataframe(warehouse.spark, stream_df.schema).withColumn(
        BATCH_ID, F.lit(0).cast("long")
    )
    table = PartitionedTable(warehouse, f"{name}_state")
    return AdDayState(table.declare(compute_changes(empty_df, 0).schema))


def bronze_writer(
    lines: DataFrame,
    warehouse: Warehouse,
    parse: Callable[[DataFrame], DataFrame] = exports.parse_json,
) -> DataStreamWriter:
    """Append each export line exactly once to either the bronze or the quarantine table.

    Both tables are partitioned by batch id, so a replayed batch overwrites its own partition.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached_lines(batch_df) as parsed_df:
            outputs = {
                LIVE_BRONZE: exports.accepted_records(parsed_df, "line_id"),
                LIVE_QUARANTINE: exports.rejected_lines(parsed_df),
            }
            for name, df in outputs.items():
                tagged_df = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
                table = PartitionedTable(warehouse, name, "batch_id").declare(
                    tagged_df.schema
                )
                table.replace([batch_id], tagged_df)

    return _writer(parse(lines), warehouse, LIVE_BRONZE, process_batch)


def silver_writer(
    bronze: DataFrame, warehouse: Warehouse, rule: WasteRule = DEFAULT_RULE
) -> DataStreamWriter:
    """Maintain a silver table that matches a full rebuild, regardless of row arrival order.

    An invalid current version is stored as a tombstone, so an older valid version that arrives
    after a refund does not restore the ad-day.
    """

    def compute_changes(df: DataFrame, batch_id: int) -> DataFrame:
        return (
            current_versions(df, then_by=BATCH_ID)
            .filter(F.col(BATCH_ID) == batch_id)
            .withColumns(
                {
                    "delivered": F.struct(*_FILLED_COLUMN_NAMES),
                    "is_deleted": ~is_valid(),
                }
            )
            .transform(cleaning.fill_counters)
            .transform(cleaning.add_kpis)
            .transform(cleaning.add_flag, rule)
            .withColumnsRenamed(_FILLED_COLUMN_NAMES)
            .select("*", "delivered.*")
            .drop("delivered")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        repartitioned = repartition_by_ad_day(
            state.with_history(batch_df, batch_id), by_date=True, then_by=BATCH_ID
        )
        state.add(compute_changes(repartitioned.records, batch_id), is_clustered=True)

    bronze = conform(bronze, BRONZE_SCHEMA)
    state = _state(bronze, warehouse, LIVE_SILVER, compute_changes)
    state.show_as(LIVE_SILVER, *_VIEWS[LIVE_SILVER])
    return _writer(bronze, warehouse, LIVE_SILVER, process_batch)


def trend_writer(bronze: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain the daily trend. Sums are exact, so retractions leave no rounding error."""

    def compute_state_changes(df: DataFrame, batch_id: int) -> DataFrame:
        return changed_versions(df, batch_id).drop("replaced")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = checkpoint(
            changed_versions(state.with_history(batch_df, batch_id), batch_id)
        )
        writes = {
            "trend": lambda: update_trend(LIVE_TREND, state, changes_df, batch_id),
            "state": lambda: state.add(changes_df),
        }
        run_concurrently(batch_df.sparkSession, lambda name: writes[name](), writes)

    versions_df = bronze.select(*AD_DAY_KEY, version_metrics_struct().alias("version"))
    state = _state(versions_df, warehouse, LIVE_TREND, compute_state_changes)
    return _writer(versions_df, warehouse, LIVE_TREND, process_batch)


def alerts_writer(
    bronze: DataFrame, warehouse: Warehouse, rule: WasteRule = DEFAULT_RULE
) -> DataStreamWriter:
    """Maintain one alert per ad-day ever flagged as waste; a newer unflagged version withdraws it."""
    version = F.col("version")
    is_flagged = would_be_flagged(version, rule)
    versions_df = bronze.select(
        *AD_DAY_KEY, version_metrics_struct().alias("version")
    ).withColumns(
        {
            "raised_at": F.when(is_flagged, version["ingested_at"]),
            "peak_spend": F.when(is_flagged, version["spend"]),
        }
    )

    def aggregate_alert_fields(condition: Column) -> Column:
        agg_funcs = {"raised_at": F.min, "peak_spend": F.max, "version": F.max}
        return F.struct(
            *(agg(F.when(condition, F.col(c))).alias(c) for c, agg in agg_funcs.items())
        )

    def compute_changes(df: DataFrame, batch_id: int) -> DataFrame:
        return (
            df.groupBy("date", "ad_id")
            .agg(
                aggregate_alert_fields(F.lit(True)).alias("known"),
                aggregate_alert_fields(F.col(BATCH_ID) < batch_id).alias(
                    "known_before"
                ),
                F.max(BATCH_ID).alias(BATCH_ID),
            )
            .filter("known IS DISTINCT FROM known_before")
            .select(*AD_DAY_KEY, BATCH_ID, "known.*")
            .withColumn(
                "alert_state", F.when(is_flagged, "open").otherwise("withdrawn")
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state.add(compute_changes(state.with_history(batch_df, batch_id), batch_id))

    state = _state(versions_df, warehouse, WASTE_ALERTS, compute_changes)
    state.show_as(WASTE_ALERTS, *_VIEWS[WASTE_ALERTS])
    return _writer(versions_df, warehouse, WASTE_ALERTS, process_batch)


def hourly_load(bronze: DataFrame) -> DataFrame:
    """Count total, late, undated and invalid rows per UTC ingestion hour."""
    return bronze.groupBy(utc_hour("ingested_at").alias("hour_start")).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.datediff(utc_day("ingested_at"), "date") > 1).alias("late_rows"),
        F.count_if(F.col("date").isNull()).alias("undated_rows"),
        F.count_if(~is_valid()).alias("invalid_rows"),
    )


def monitor_writer(bronze: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain the hourly load counts.

    Every row must be counted exactly once, which Spark's built-in aggregation state guarantees. The
    state holds only one row per hour, so it needs no watermark and few shuffle partitions, and the
    table can be fully overwritten.
    """

    def process_batch(hourly_df: DataFrame, _: int) -> None:
        warehouse.publish(LOAD_MONITOR, hourly_df)

    return _writer(
        hourly_load(bronze), warehouse, LOAD_MONITOR, process_batch
    ).outputMode("complete")
