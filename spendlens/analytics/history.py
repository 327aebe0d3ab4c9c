"""Attribute and KPI history, rebuilt from landed records because daily overwrites discard it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.clock import utc_day
from spendlens.functions.exact import (
    sum_amounts,
    to_dollars,
    exact_sum,
    subtract_amounts,
    zero_if_null,
)
from spendlens.functions.kpis import DEFAULT_RULE, WasteRule
from spendlens.operators.cleaning import drop_null_dates, is_valid, would_be_flagged
from spendlens.operators.versions import version_metrics_struct

TRACKED_ATTRIBUTES = ("campaign_id", "ad_set_id", "ad_name", "status")


def build_attribute_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each ad's campaign, ad set, creative name and status.

    `valid_to` is exclusive (the first day of the next period) and is null for the current period.
    """
    ad_window = Window.partitionBy("ad_id").orderBy("date")
    lifetime_window = ad_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    attributes = F.struct(*TRACKED_ATTRIBUTES)
    period_starts = (
        drop_null_dates(versions)
        .withColumns(
            {
                "is_start": ~attributes.eqNullSafe(F.lag(attributes).over(ad_window)),
                "position": F.row_number().over(ad_window),
                "after_last": F.count("*").over(lifetime_window) + 1,
            }
        )
        .filter("is_start")
    )
    next_start_position = F.coalesce(F.lead("position").over(ad_window), "after_last")
    return period_starts.select(
        "ad_id",
        F.col("date").alias("valid_from"),
        F.lead("date").over(ad_window).alias("valid_to"),
        *TRACKED_ATTRIBUTES,
        (next_start_position - F.col("position")).alias("days_reported"),
    )


def compute_net_changes(
    bronze: DataFrame, *keys: Column | str, rule: WasteRule = DEFAULT_RULE
) -> DataFrame:
    """Compute net changes to silver totals, grouped by `keys` derived from `date` and `load_day`.

    Each new version of an ad-day adds its metrics and subtracts those of the version it
    supersedes. Returns the counts `ads`, `flagged` and `conversions`, and the amounts
    `spend` and `waste`.
    """
    version = F.col("version")
    is_flagged = would_be_flagged(version, rule)
    contribution = F.struct(
        F.lit(1).alias("ads"),
        is_flagged.cast("int").alias("flagged"),
        version["spend"].alias("spend"),
        version["conversions"].alias("conversions"),
        F.when(is_flagged, version["spend"]).alias("waste"),
    )
    changelog = (
        bronze.groupBy("date", "ad_id", utc_day("ingested_at").alias("load_day"))
        .agg(F.max(version_metrics_struct()).alias("version"))
        .withColumn(
            "added",
            F.when(is_valid("version.spend", "version.impressions"), contribution),
        )
        .withColumn(
            "replaced",
            F.lag("added").over(
                Window.partitionBy("date", "ad_id").orderBy("load_day")
            ),
        )
    )

    def net_count(name: str) -> Column:
        added, replaced = (
            zero_if_null(F.sum(f"{side}.{name}")) for side in ("added", "replaced")
        )
        return (added - replaced).alias(name)

    def net_amount(name: str) -> Column:
        return subtract_amounts(
            exact_sum(f"added.{name}"), exact_sum(f"replaced.{name}")
        ).alias(name)

    return changelog.groupBy(*keys).agg(
        *map(net_count, ("ads", "flagged", "conversions")),
        *map(net_amount, ("spend", "waste")),
    )


def build_kpi_history(bronze: DataFrame, rule: WasteRule = DEFAULT_RULE) -> DataFrame:
    """Return the overall totals as of the end of each UTC day on which records were ingested.

    Uses a cumulative sum of daily net changes instead of rebuilding silver for each day.
    """
    # An unpartitioned window is safe here: there is only one row per calendar day.
    cumulative_window = Window.orderBy("load_day")
    return compute_net_changes(bronze, "load_day", rule=rule).select(
        "load_day",
        F.sum("ads").over(cumulative_window).alias("total_ads"),
        F.sum("flagged").over(cumulative_window).alias("total_non_performing_ads"),
        to_dollars(sum_amounts("spend", cumulative_window)).alias("total_spend"),
        F.sum("conversions").over(cumulative_window).alias("total_conversions"),
        to_dollars(sum_amounts("waste", cumulative_window)).alias("total_wasted_spend"),
    )
