"""Incrementally update the daily trend by adding new versions' metrics and retracting old ones.

Each row of the trend table stores its exact `sums` and the id of the last batch applied.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions import kpis
from spendlens.functions.exact import sum_amounts, exact_sum, is_exact, zero_if_null
from spendlens.operators.cleaning import is_valid
from spendlens.operators.partitions import in_partitions, outside_partitions
from spendlens.operators.reports import daily_metrics
from spendlens.operators.subtotals import REPORTED_COUNTERS
from spendlens.streaming.state import BATCH_ID, AdDayState, get_latest_records

METADATA_COLUMNS = ("sums", BATCH_ID)


def changed_versions(df: DataFrame, batch_id: int) -> DataFrame:
    """Return the ad-days whose current `version` the batch changes, with the `replaced` version."""
    is_earlier_batch = F.col(BATCH_ID) < batch_id
    return (
        df.groupBy("date", "ad_id")
        .agg(
            F.max("version").alias("version"),
            F.max(F.when(is_earlier_batch, F.col("version"))).alias("replaced"),
            F.max(BATCH_ID).alias(BATCH_ID),
        )
        .filter("version IS DISTINCT FROM replaced")
    )


def update_trend(
    table_name: str, state: AdDayState, changes_df: DataFrame, batch_id: int
) -> None:
    """Apply a batch's changes to `table_name`, skipping a batch that was already applied.

    Dates are recomputed from the state only if the table is missing or out of sync, or if one of
    their sums has overflowed its decimal type, which makes exact retraction impossible.
    """

    def get_current_state() -> DataFrame:
        return get_latest_records(
            state.before(batch_id).unionByName(changes_df.drop("replaced"))
        )

    warehouse = state.table.warehouse
    stored_df = warehouse.read(table_name) if warehouse.exists(table_name) else None
    has_exact_sums = is_exact("sums.spend") & is_exact("sums.ctr_sum")
    date_statuses = (
        []
        if stored_df is None
        else stored_df.select("date", BATCH_ID, has_exact_sums).collect()
    )
    applied_batch_ids = {last_batch_id for _, last_batch_id, _ in date_statuses}
    if applied_batch_ids == {batch_id}:
        return

    if applied_batch_ids == {batch_id - 1}:
        overflowed_days = [day for day, _, exact in date_statuses if not exact]
        partials_df = stored_df.select("date", "sums.*").union(
            _aggregate_by_date(changes_df, version=1, replaced=-1)
        )
        if overflowed_days:
            recomputed_df = _aggregate_by_date(
                get_current_state().filter(in_partitions(overflowed_days)), version=1
            )
            partials_df = partials_df.filter(outside_partitions(overflowed_days)).union(
                recomputed_df
            )
        sums_df = partials_df.groupBy("date").agg(*_rollup_aggregates())
    else:
        sums_df = _aggregate_by_date(
            get_current_state() if batch_id else changes_df, version=1
        )
    trend_df = sums_df.filter("ctr_rows > 0").select(
        "date",
        *daily_metrics(),
        F.struct(*sums_df.drop("date").columns).alias("sums"),
        F.lit(batch_id).cast("long").alias(BATCH_ID),
    )
    warehouse.publish(table_name, trend_df)


def _aggregate_by_date(ad_days_df: DataFrame, **signs: int) -> DataFrame:
    """Sum the metrics of valid versions by date. `signs` maps each version column to 1 or -1."""
    signed_cols = [
        F.col(name).withField("sign", F.lit(sign)) for name, sign in signs.items()
    ]
    versions_df = ad_days_df.select("date", F.inline(F.array(*signed_cols))).filter(
        is_valid()
    )
    with_ctr_df = versions_df.withColumn(
        "ctr", kpis.ctr(zero_if_null("clicks"), "impressions")
    )
    return with_ctr_df.groupBy("date").agg(*_signed_sums())


# Cache both expression lists: building them takes hundreds of JVM calls and every batch needs them.
@cache
def _signed_sums() -> list[Column]:
    sign = F.col("sign").cast("long")
    return [
        exact_sum(sign * F.col("spend")).alias("spend"),
        exact_sum(sign * F.col("ctr"), kpis.RATE_PLACES).alias("ctr_sum"),
        F.sum(sign).alias("ctr_rows"),
        *(
            F.sum(sign * zero_if_null(counter)).alias(counter)
            for counter in REPORTED_COUNTERS
        ),
    ]


@cache
def _rollup_aggregates() -> list[Column]:
    amounts = [sum_amounts(name).alias(name) for name in ("spend", "ctr_sum")]
    return amounts + [
        F.sum(name).alias(name) for name in ("ctr_rows", *REPORTED_COUNTERS)
    ]
