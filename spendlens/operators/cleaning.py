"""Clean bronze into silver: one valid row per ad and day, with KPIs and the non-performing flag."""

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions import kpis
from spendlens.functions.exact import ColumnOrName, as_column, is_finite, zero_if_null
from spendlens.functions.kpis import DEFAULT_RULE, WasteRule
from spendlens.operators.versions import (
    METRIC_COLUMNS,
    current_values,
    current_versions,
    mark_current,
    version_metrics_struct,
)
from spendlens.schema import FLAG

# Counters that a delivery may omit when there was no activity.
OPTIONAL_COUNTERS = ("clicks", "conversions", "reach", "video_views")


def has_valid_spend(spend: ColumnOrName = "spend") -> Column:
    """Check that spend is finite and positive. Never returns null."""
    return F.coalesce((as_column(spend) > 0) & is_finite(spend), F.lit(False))


def is_valid(
    spend: ColumnOrName = "spend", impressions: ColumnOrName = "impressions"
) -> Column:
    """Check for valid spend and positive impressions, as silver requires. Never returns null."""
    return has_valid_spend(spend) & (zero_if_null(impressions) > 0)


def has_plausible_clicks() -> Column:
    """Check that clicks are between zero and impressions, as click rate statistics assume."""
    return F.col("clicks").between(0, F.col("impressions"))


def would_be_flagged(version: Column, rule: WasteRule = DEFAULT_RULE) -> Column:
    """Check whether a struct of raw metrics, evaluated on its own, is valid and non-performing."""
    ctr = kpis.ctr(zero_if_null(version["clicks"]), version["impressions"])
    return is_valid(version["spend"], version["impressions"]) & kpis.is_non_performing(
        ctr, zero_if_null(version["conversions"]), version["spend"], rule
    )


def drop_invalid(records: DataFrame) -> DataFrame:
    """Keep the rows with finite positive spend and positive impressions."""
    return records.filter(is_valid())


def drop_null_dates(records: DataFrame) -> DataFrame:
    """Drop rows with a null date, which cleaning keeps but a time series cannot use."""
    return records.filter(F.col("date").isNotNull())


def fill_counters(records: DataFrame) -> DataFrame:
    """Fill null optional counters with 0. Negative and implausible values are left unchanged."""
    return records.fillna(
        0, [name for name in OPTIONAL_COUNTERS if name in records.columns]
    )


@cache
def _kpi_columns() -> dict[str, Column]:
    """Build the KPI expressions. Cached to avoid hundreds of JVM calls per micro-batch."""
    return {
        "ctr": kpis.ctr("clicks", "impressions"),
        "cpc": kpis.cpc("spend", "clicks"),
        "cpm": kpis.cpm("spend", "impressions"),
        "conversion_rate": kpis.conversion_rate("conversions", "clicks"),
        "cost_per_conversion": kpis.cost_per_conversion("spend", "conversions"),
    }


def add_kpis(records: DataFrame) -> DataFrame:
    """Add the five KPI columns."""
    return records.withColumns(_kpi_columns())


def add_flag(records: DataFrame, rule: WasteRule = DEFAULT_RULE) -> DataFrame:
    """Add the non-performing flag, evaluated on the rounded `ctr`."""
    return records.withColumn(
        FLAG, kpis.is_non_performing("ctr", "conversions", "spend", rule)
    )


def add_audit_timestamp(
    df: DataFrame, column: str, timestamp: datetime | None = None
) -> DataFrame:
    """Add an audit column set to `timestamp`, defaulting to the query's current timestamp."""
    return df.withColumn(
        column, F.current_timestamp() if timestamp is None else F.lit(timestamp)
    )


def clean(versions: DataFrame, rule: WasteRule = DEFAULT_RULE) -> DataFrame:
    """Transform current versions into silver rows, without the audit timestamp."""
    valid = drop_invalid(versions.drop("ingested_at"))
    return valid.transform(fill_counters).transform(add_kpis).transform(add_flag, rule)


def build_silver(
    bronze: DataFrame, run_time: datetime | None = None, rule: WasteRule = DEFAULT_RULE
) -> DataFrame:
    """Build the silver table from bronze.

    Deduplication runs before validation, so a refund that sets spend to 0 removes its ad-day
    instead of restoring an older version.
    """
    return add_audit_timestamp(
        clean(current_versions(bronze), rule), "transformed_at", run_time
    )


def build_narrow_silver(
    bronze: DataFrame, *extra_columns: str, rule: WasteRule = DEFAULT_RULE
) -> DataFrame:
    """Build silver rows with only the key, core metrics, KPIs, flag and `extra_columns`."""
    return clean(current_values(bronze, [*METRIC_COLUMNS, *extra_columns]), rule)


def get_rejected_rows(bronze: DataFrame) -> DataFrame:
    """Return the original bronze rows excluded from silver, with a rejection `reason`."""
    reason = (
        F.when(~F.col("is_current"), "duplicate")
        .when(~has_valid_spend(), "invalid_spend")
        .when(~is_valid(), "invalid_impressions")
    )
    with_reason = mark_current(bronze).select(*bronze.columns, reason.alias("reason"))
    return with_reason.filter(F.col("reason").isNotNull())


def count_rows_by_step(bronze: DataFrame, rule: WasteRule = DEFAULT_RULE) -> DataFrame:
    """Return one row with counts of rows read, remaining after each cleaning step, and flagged."""
    ad_days = bronze.groupBy("date", "ad_id").agg(
        F.count("*").alias("versions"), F.max(version_metrics_struct()).alias("current")
    )
    return ad_days.agg(
        zero_if_null(F.sum("versions")).alias("bronze_rows"),
        F.count("*").alias("deduplicated_rows"),
        F.count_if(has_valid_spend("current.spend")).alias("positive_spend_rows"),
        F.count_if(is_valid("current.spend", "current.impressions")).alias(
            "silver_rows"
        ),
        F.count_if(would_be_flagged(F.col("current"), rule)).alias("flagged_rows"),
    )
