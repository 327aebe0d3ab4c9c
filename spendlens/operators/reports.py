"""The four gold reports and their previews, each computed from silver rows.

Every mean is the unweighted mean of the rows' rounded KPIs, and every count of "ads" counts
ad-days. See `spendlens.analytics` for pooled KPIs and distinct counts.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions import kpis
from spendlens.functions.exact import to_dollars, zero_if_null, rounded_mean
from spendlens.operators.cleaning import add_audit_timestamp
from spendlens.operators.subtotals import (
    MEAN_PLACES,
    REPORTED_COUNTERS,
    roll_up,
    subtotals,
)
from spendlens.schema import FLAG

CAMPAIGN_SUMMARY = "gold_campaign_summary"
NON_PERFORMING_ADS = "gold_non_performing_ads"
DAILY_TREND = "gold_daily_trend"
KPI_SUMMARY = "gold_kpi_summary"
REPORTS = (CAMPAIGN_SUMMARY, NON_PERFORMING_ADS, DAILY_TREND, KPI_SUMMARY)

CAMPAIGN_GROUP = ("campaign_id", "campaign_name", "objective")

# Output columns of the non-performing ads report.
_DETAIL_COLUMNS = (
    "ad_id",
    "campaign_name",
    "ad_set_name",
    "ad_name",
    "status",
    "spend",
    "impressions",
    "clicks",
    "ctr",
    "cpc",
    "conversions",
    "date",
)

# Output columns of the KPI view.
_KPI_VIEW_COLUMNS = (
    "ad_id",
    "campaign_name",
    "spend",
    "impressions",
    "clicks",
    "ctr",
    "cpc",
    "cpm",
    "conversions",
    "conversion_rate",
    "is_non_performing",
)


def _total_columns(prefix: str) -> list[Column]:
    return [
        to_dollars("spend").alias(f"{prefix}_spend"),
        *(F.col(counter).alias(f"{prefix}_{counter}") for counter in REPORTED_COUNTERS),
    ]


def _mean_columns(prefix: str, *kpi_names: str) -> list[Column]:
    return [
        rounded_mean(f"{kpi}_sum", f"{kpi}_rows", MEAN_PLACES[kpi]).alias(
            f"{prefix}_{kpi}"
        )
        for kpi in kpi_names
    ]


def campaign_metrics() -> list[Column]:
    """Return the campaign report's metric columns, computed from a group's `subtotals`."""
    estimate = kpis.wasted_spend_estimate(to_dollars("spend"), "flagged_rows", "rows")
    return [
        *_total_columns("total"),
        *_mean_columns("avg", "ctr", "cpc", "cpm", "conversion_rate"),
        F.col("rows").alias("total_ads"),
        F.col("flagged_rows").alias("non_performing_ads"),
        estimate.alias("wasted_spend_estimate"),
    ]


def daily_metrics() -> list[Column]:
    """Return the daily trend's metric columns, computed from a date's `subtotals`."""
    return [*_total_columns("daily"), *_mean_columns("avg", "ctr")]


def build_overall_summary(campaign_subtotals: DataFrame) -> DataFrame:
    """Build the overall summary from `subtotals` whose keys include `campaign_id`."""
    return roll_up(
        campaign_subtotals, total_campaigns=F.count_distinct("campaign_id")
    ).select(
        *_total_columns("total"),
        *_mean_columns("overall", "ctr", "cpc", "cpm"),
        "total_campaigns",
        zero_if_null("rows").alias("total_ads"),
        F.col("flagged_rows").alias("total_non_performing_ads"),
        to_dollars("waste").alias("total_wasted_spend"),
    )


def campaign_summary(
    silver: DataFrame, group: Sequence[str] = CAMPAIGN_GROUP
) -> DataFrame:
    """Return totals, mean KPIs and estimated waste, by default per campaign id, name, objective."""
    return subtotals(silver, *group).select(*group, *campaign_metrics())


def daily_totals(silver: DataFrame) -> DataFrame:
    """Return spend, counters and mean click-through rate for each date with data, unsorted."""
    return subtotals(silver, "date").select("date", *daily_metrics())


def daily_trend(silver: DataFrame) -> DataFrame:
    """Return the daily totals sorted by date."""
    return sort_by_date(daily_totals(silver))


def kpi_summary(silver: DataFrame) -> DataFrame:
    """Return one row of overall metrics. Wasted spend is the actual spend of flagged rows."""
    return build_overall_summary(subtotals(silver, "campaign_id"))


def flagged(silver: DataFrame) -> DataFrame:
    """Return non-performing rows regardless of status, since a paused ad can still have spend."""
    return silver.filter(F.col(FLAG))


def non_performing_ads(silver: DataFrame) -> DataFrame:
    """Return all non-performing ad-days, highest spend first."""
    return sort_by_spend_desc(build_report(NON_PERFORMING_ADS, silver))


def build_report(
    name: str, silver: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Build one of `REPORTS` for storage, unsorted. The three summaries include `updated_at`."""
    if name == NON_PERFORMING_ADS:
        return flagged(silver).select(*_DETAIL_COLUMNS)
    summarize = {
        CAMPAIGN_SUMMARY: campaign_summary,
        DAILY_TREND: daily_totals,
        KPI_SUMMARY: kpi_summary,
    }[name]
    return add_audit_timestamp(summarize(silver), "updated_at", run_time)


def ad_day_order() -> list[Column]:
    """Return a deterministic sort order for silver rows: by ad, then by date with nulls last."""
    return [F.asc("ad_id"), F.asc_nulls_last("date")]


def spend_desc_order() -> list[Column]:
    """Return the sort order of the non-performing ads report: highest spend first."""
    return [F.desc("spend"), *ad_day_order()]


def sort_by_spend_desc(ad_days: DataFrame) -> DataFrame:
    """Sort ad-days by `spend_desc_order`."""
    return ad_days.orderBy(*spend_desc_order())


def sort_by_date(df: DataFrame) -> DataFrame:
    """Sort by date ascending, with nulls first."""
    return df.orderBy(F.asc_nulls_first("date"))


def kpi_view(silver: DataFrame) -> DataFrame:
    """Select the silver columns that summarize an ad's performance."""
    return silver.select(*_KPI_VIEW_COLUMNS)


def top_n(df: DataFrame, order: Sequence[Column | str], count: int) -> DataFrame:
    """Return the first `count` rows by `order`. Each task keeps at most `count` rows."""
    return df.orderBy(*order).limit(count)


def top_non_performing(silver: DataFrame, count: int = 10) -> DataFrame:
    """Return the `count` non-performing ad-days with the highest spend."""
    return non_performing_ads(silver).limit(count)


def latest_days(trend: DataFrame, count: int = 5) -> DataFrame:
    """Return the trend rows for the latest `count` dates that have data, newest first."""
    return top_n(trend, [F.desc_nulls_last("date")], count)
