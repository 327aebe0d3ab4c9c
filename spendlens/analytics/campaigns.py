"""Campaign performance: weighted KPIs, drill-downs and trends over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.exact import (
    sum_amounts,
    to_cents,
    to_dollars,
    exact_sum,
    zero_if_null,
)
from spendlens.functions.kpis import flagged_spend, safe_divide
from spendlens.functions.votes import most_frequent
from spendlens.operators.cleaning import drop_null_dates
from spendlens.operators.joins import join_on
from spendlens.operators.reports import CAMPAIGN_GROUP, campaign_summary

HIERARCHY = ("campaign_id", "ad_set_id", "ad_id")
SEGMENTS = ("objective", "ad_set_name", "ad_name")


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _subtotal_aggregates() -> list[Column]:
    """Return sum expressions over silver rows that can be re-aggregated without precision loss."""
    return [
        exact_sum("spend").alias("spend"),
        flagged_spend().alias("waste"),
        *_sum_columns("impressions", "clicks", "conversions"),
    ]


def summarize_by_campaign_id(silver: DataFrame) -> DataFrame:
    """Build the campaign report with one row per campaign id, merging renames and misspellings.

    Each campaign uses its most frequent name and objective pair; rows with a null id are grouped
    into one unnamed campaign. `merged_groups` is the campaign's row count in the standard report.
    """
    label_cols = ("campaign_name", "objective")
    label_mode = F.when(
        F.isnotnull("campaign_id"), most_frequent(F.struct(*label_cols), "rows")
    )
    campaign_labels = (
        silver.groupBy(*CAMPAIGN_GROUP)
        .agg(F.count("*").alias("rows"))
        .groupBy("campaign_id")
        .agg(
            *(label_mode[c].alias(c) for c in label_cols),
            F.count("*").alias("merged_groups"),
        )
    )
    summary = campaign_summary(silver, ["campaign_id"])
    metric_cols = summary.drop("campaign_id").columns
    return join_on(summary, campaign_labels, ["campaign_id"]).select(
        *CAMPAIGN_GROUP, *metric_cols, "merged_groups"
    )


def compute_weighted_kpis(silver: DataFrame) -> DataFrame:
    """Compute each campaign's KPIs from its totals, so days are weighted by volume."""
    has_reach = F.col("reach") > 0
    ad_totals = silver.groupBy(*HIERARCHY).agg(
        *_subtotal_aggregates(),
        *_sum_columns("video_views"),
        F.sum(F.when(has_reach, F.col("reach"))).alias("reach"),
        F.sum(F.when(has_reach, F.col("impressions"))).alias("shown_with_reach"),
    )
    campaign_totals = ad_totals.groupBy("campaign_id").agg(
        F.count_distinct("ad_id").alias("ads"),
        F.count_distinct("ad_set_id").alias("ad_sets"),
        to_dollars(sum_amounts("spend")).alias("spend"),
        *_sum_columns(
            "impressions",
            "clicks",
            "conversions",
            "video_views",
            "reach",
            "shown_with_reach",
        ),
    )
    return campaign_totals.select(
        "campaign_id",
        "ads",
        "ad_sets",
        "spend",
        (safe_divide("clicks", "impressions") * 100).alias("ctr"),
        safe_divide("spend", "clicks").alias("cpc"),
        (safe_divide("spend", "impressions") * 1000).alias("cpm"),
        zero_if_null(safe_divide("conversions", "clicks") * 100).alias(
            "conversion_rate"
        ),
        safe_divide("spend", "conversions").alias("cost_per_conversion"),
        (safe_divide("video_views", "impressions") * 100).alias("video_view_rate"),
        safe_divide("shown_with_reach", "reach").alias("frequency"),
    )


def hierarchy_rollup(silver: DataFrame) -> DataFrame:
    """Roll up metrics to the ad, ad set, campaign and total levels, identified by `grain`."""
    grain = (
        F.when(F.grouping("campaign_id") == 1, "total")
        .when(F.grouping("ad_set_id") == 1, "campaign")
        .when(F.grouping("ad_id") == 1, "ad_set")
        .otherwise("ad")
    )
    # Pre-aggregate by ad so the rollup does not expand every ad-day row.
    ad_totals = silver.groupBy(*HIERARCHY).agg(*_subtotal_aggregates())
    rollup = ad_totals.rollup(*HIERARCHY).agg(
        F.count_distinct("ad_id").alias("ads"),
        to_dollars(sum_amounts("spend")).alias("spend"),
        *_sum_columns("impressions", "clicks", "conversions"),
        to_dollars(sum_amounts("waste")).alias("wasted_spend"),
        grain.alias("grain"),
    )
    return rollup.select("grain", *rollup.columns[:-1])


def segment_cube(silver: DataFrame) -> DataFrame:
    """Aggregate metrics for every combination of objective, audience and creative.

    `rolled_up` is a bitmask of the rolled-up dimensions: objective (4), audience (2), creative (1).
    """
    ad_totals = silver.groupBy(*SEGMENTS, "ad_id").agg(*_subtotal_aggregates())
    cube = ad_totals.cube(*SEGMENTS).agg(
        F.count_distinct("ad_id").alias("ads"),
        to_dollars(sum_amounts("spend")).alias("spend"),
        *_sum_columns("conversions"),
        to_dollars(sum_amounts("waste")).alias("wasted_spend"),
        (F.sum("clicks") / F.sum("impressions") * 100).alias("ctr"),
        F.grouping_id().cast("int").alias("rolled_up"),
    )
    return cube.select("rolled_up", *cube.columns[:-1])


def monthly_spend_change(silver: DataFrame) -> DataFrame:
    """Compute month-over-month spend change per campaign; null if the prior month has no rows."""
    monthly_totals = (
        drop_null_dates(silver)
        .groupBy("campaign_id", F.trunc("date", "month").alias("month_start"))
        .agg(*_subtotal_aggregates())
    )
    campaign_window = Window.partitionBy("campaign_id").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(campaign_window) == F.add_months(
        "month_start", -1
    )

    def lag_month(name: str) -> Column:
        return F.when(is_consecutive, F.lag(name).over(campaign_window))

    spend_delta = (to_cents("spend") - to_cents(lag_month("spend"))) / 100
    return monthly_totals.select(
        "campaign_id",
        "month_start",
        to_dollars("spend").alias("spend"),
        "conversions",
        to_dollars("waste").alias("wasted_spend"),
        to_dollars(lag_month("spend")).alias("previous_spend"),
        to_dollars(lag_month("waste")).alias("previous_wasted_spend"),
        (safe_divide(spend_delta, to_dollars(lag_month("spend"))) * 100).alias(
            "spend_change_pct"
        ),
    )


def compute_rolling_kpis(silver: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per campaign with 7-day rolling KPIs and running totals."""
    daily = (
        drop_null_dates(silver)
        .groupBy("campaign_id", "date")
        .agg(*_subtotal_aggregates())
    )
    metric_cols = daily.columns[2:]

    # Fill date gaps by exploding each row through the day before the next row.
    campaign_window = Window.partitionBy("campaign_id").orderBy(F.unix_date("date"))
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("date").over(campaign_window), 1), "date"
    )
    gap_filled = (
        daily.withColumn("until", fill_end_date)
        .withColumn("day", F.explode(F.sequence("date", "until")))
        .select(
            "campaign_id",
            F.col("day").alias("date"),
            *(
                F.when(F.col("day") == F.col("date"), F.col(c)).alias(c)
                for c in metric_cols
            ),
        )
    )

    window_7d = campaign_window.rowsBetween(-6, Window.currentRow)
    cumulative_window = campaign_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return gap_filled.select(
        "campaign_id",
        "date",
        zero_if_null(to_dollars("spend")).alias("spend"),
        zero_if_null(to_dollars(sum_amounts("spend", window_7d))).alias("spend_7d"),
        zero_if_null(F.sum("conversions").over(window_7d)).alias("conversions_7d"),
        (
            safe_divide(
                F.sum("clicks").over(window_7d), F.sum("impressions").over(window_7d)
            )
            * 100
        ).alias("ctr_7d"),
        to_dollars(sum_amounts("spend", cumulative_window)).alias("cumulative_spend"),
        to_dollars(sum_amounts("waste", cumulative_window)).alias(
            "cumulative_wasted_spend"
        ),
    )
