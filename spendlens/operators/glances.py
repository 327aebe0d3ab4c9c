"""Previews from `reports`, computed directly from bronze when silver has not been built.

Each returns the same rows as it would on the full silver table, but first identifies the relevant
records with a cheap query and fully cleans only those.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.kpis import DEFAULT_RULE, WasteRule
from spendlens.operators import reports
from spendlens.operators.cleaning import (
    build_silver,
    drop_null_dates,
    build_narrow_silver,
    add_audit_timestamp,
)
from spendlens.operators.joins import join_on
from spendlens.operators.partitions import in_partitions, partition_values
from spendlens.schema import AD_DAY_KEY
from spendlens.session import checkpoint


def _with_all_columns(
    top_rows: DataFrame, bronze: DataFrame, rule: WasteRule
) -> DataFrame:
    """Build full silver rows for a top-k result, broadcasting its k keys to filter bronze."""
    matching_versions = join_on(
        bronze, F.broadcast(top_rows.select(*AD_DAY_KEY)), AD_DAY_KEY, "left_semi"
    )
    return build_silver(matching_versions, rule=rule)


def preview_kpis(
    bronze: DataFrame, count: int = 10, rule: WasteRule = DEFAULT_RULE
) -> DataFrame:
    """Return the KPI view of the first `count` silver rows, ordered by ad and date."""
    order = reports.ad_day_order()
    top_rows = reports.top_n(build_narrow_silver(bronze), order, count)
    return reports.kpi_view(
        reports.top_n(_with_all_columns(top_rows, bronze, rule), order, count)
    )


def top_non_performing(
    bronze: DataFrame, count: int = 10, rule: WasteRule = DEFAULT_RULE
) -> DataFrame:
    """Return the `count` non-performing ad-days with the highest spend."""
    flagged = reports.flagged(build_narrow_silver(bronze, rule=rule))
    top_rows = reports.top_n(flagged, reports.spend_desc_order(), count)
    return reports.top_non_performing(_with_all_columns(top_rows, bronze, rule), count)


def latest_days(
    bronze: DataFrame, run_time: datetime | None = None, count: int = 5
) -> DataFrame:
    """Return the daily trend for the latest dates that have silver rows, newest first.

    These are almost always the latest dates in bronze, which can be filtered at scan time. Falls
    back to cleaning all dates only if that yields fewer than `count` dates with valid rows.
    """

    def build_trend(records: DataFrame) -> DataFrame:
        return add_audit_timestamp(
            reports.daily_totals(build_narrow_silver(records)), "updated_at", run_time
        )

    latest_dates = sorted(partition_values(drop_null_dates(bronze)), reverse=True)[
        :count
    ]
    recent_trend = checkpoint(build_trend(bronze.filter(in_partitions(latest_dates))))
    return reports.latest_days(
        recent_trend if recent_trend.count() == count else build_trend(bronze), count
    )
