"""Wasted spend analysis and what-if simulations of pause rules and thresholds."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import kpis
from spendlens.functions.exact import (
    sum_amounts,
    to_cents,
    to_dollars,
    exact_sum,
    money_sum,
    zero_if_null,
)
from spendlens.functions.kpis import WasteRule, flagged_spend, safe_divide
from spendlens.operators.cleaning import drop_null_dates
from spendlens.operators.joins import join_on
from spendlens.operators.reports import CAMPAIGN_GROUP, flagged
from spendlens.operators.running_totals import running_totals
from spendlens.schema import FLAG


def estimate_gap(silver_df: DataFrame) -> DataFrame:
    """Compare the campaign report's prorated waste estimate with the actual flagged spend."""
    campaigns_df = silver_df.groupBy(*CAMPAIGN_GROUP).agg(
        money_sum("spend").alias("total_spend"),
        kpis.flagged_count().alias("flagged_rows"),
        F.count("*").alias("rows"),
        flagged_spend().alias("actual"),
    )
    estimate = kpis.wasted_spend_estimate("total_spend", "flagged_rows", "rows")
    gap_cents = F.rint(F.col("wasted_spend_estimate") * 100) - to_cents("actual")
    return campaigns_df.withColumn("wasted_spend_estimate", estimate).select(
        *CAMPAIGN_GROUP,
        "total_spend",
        "wasted_spend_estimate",
        to_dollars("actual").alias("actual_wasted_spend"),
        (gap_cents / 100).alias("estimate_gap"),
    )


def get_top_wasteful_ads(silver_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each campaign's `top_n` ads by wasted spend, with their share of its waste."""
    ad_waste_df = (
        flagged(silver_df)
        .groupBy("campaign_id", "ad_id")
        .agg(
            to_cents(exact_sum("spend")).alias("waste"),
            F.count("*").alias("flagged_days"),
        )
    )
    # Spark applies the limit in each task before the shuffle, so large campaigns don't cause skew.
    rank_window = Window.partitionBy("campaign_id").orderBy(F.desc("waste"), "ad_id")
    top_ads_df = ad_waste_df.withColumn(
        "waste_rank", F.row_number().over(rank_window)
    ).filter(F.col("waste_rank") <= top_n)
    totals_df = ad_waste_df.groupBy("campaign_id").agg(
        F.sum("waste").alias("campaign_waste")
    )
    return join_on(top_ads_df, totals_df, ["campaign_id"]).select(
        "campaign_id",
        "ad_id",
        "waste_rank",
        (F.col("waste") / 100).alias("wasted_spend"),
        "flagged_days",
        safe_divide("waste", "campaign_waste").alias("campaign_share"),
    )


def compute_waste_pareto(silver_df: DataFrame) -> DataFrame:
    """Rank flagged ads by descending waste and mark the smallest set covering 80% of the total."""
    ads_df = (
        flagged(silver_df)
        .groupBy("ad_id")
        .agg(to_cents(exact_sum("spend")).alias("waste"), F.lit(1).alias("ads"))
    )
    ranked_df = running_totals(
        ads_df, order=[F.desc("waste"), "ad_id"], amounts=["ads", "waste"]
    )
    cumulative_waste = (F.col("waste_before") + F.col("waste")) / 100
    return ranked_df.select(
        "ad_id",
        (F.col("ads_before") + 1).alias("waste_rank"),
        (F.col("waste") / 100).alias("wasted_spend"),
        cumulative_waste.alias("cumulative_waste"),
        safe_divide(cumulative_waste, F.col("waste_total") / 100).alias(
            "cumulative_share"
        ),
        (F.col("waste_before") * 5 < F.col("waste_total") * 4).alias("in_top_80"),
    )


def find_flagged_streaks(silver_df: DataFrame) -> DataFrame:
    """Find consecutive flagged days per ad; `is_open` marks streaks ending on its latest date."""
    by_ad = Window.partitionBy("ad_id")
    flagged_df = flagged(
        drop_null_dates(silver_df).withColumn("latest_date", F.max("date").over(by_ad))
    )
    # Gaps and islands: date minus row number is constant only across consecutive days.
    streak_key = F.date_sub("date", F.row_number().over(by_ad.orderBy("date")))
    return (
        flagged_df.withColumn("streak", streak_key)
        .groupBy("ad_id", "streak")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").cast("int").alias("streak_days"),
            money_sum("spend").alias("wasted_spend"),
            (F.max("date") == F.max("latest_date")).alias("is_open"),
        )
        .drop("streak")
    )


def simulate_pause_rule(silver_df: DataFrame, after_days: int = 3) -> DataFrame:
    """Compute savings and losses from pausing ads after `after_days` consecutive flagged days."""
    ad_window = Window.partitionBy("ad_id").orderBy(F.unix_date("date"))
    recent_flags = F.count_if(FLAG).over(
        ad_window.rangeBetween(1 - after_days, Window.currentRow)
    )
    paused_df = (
        drop_null_dates(silver_df)
        .withColumn("trigger", F.when(recent_flags == after_days, F.col("date")))
        .withColumn("pause_date", F.min("trigger").over(ad_window))
        .filter(F.col("pause_date").isNotNull())
    )
    is_after_pause = F.col("date") > F.col("pause_date")

    def value_or_zero(condition: Column, col_name: str) -> Column:
        return F.when(condition, F.col(col_name)).otherwise(0)

    return paused_df.groupBy("ad_id", "pause_date").agg(
        F.count_if(is_after_pause).alias("later_days"),
        money_sum(value_or_zero(is_after_pause, "spend")).alias("saved_spend"),
        money_sum(value_or_zero(is_after_pause & F.col(FLAG), "spend")).alias(
            "saved_waste"
        ),
        F.sum(value_or_zero(is_after_pause, "conversions")).alias("lost_conversions"),
    )


def pause_rule_sweep(silver_df: DataFrame, most_days: int = 7) -> DataFrame:
    """Return `simulate_pause_rule` totals for each threshold from 1 to `most_days` days.

    A row's spend is saved by any threshold up to its ad's longest prior streak (`record`). Rows
    are therefore pre-aggregated by that length, and only the aggregates are exploded per threshold.
    """
    ad_window = Window.partitionBy("ad_id").orderBy("date")
    preceding = ad_window.rowsBetween(Window.unboundedPreceding, -1)
    flagged_date = F.when(F.col(FLAG), F.col("date"))
    starts_streak = (
        ~F.lag(flagged_date).over(ad_window).eqNullSafe(F.date_sub("date", 1))
    )
    streak = F.col("streak")
    max_prior_streak = F.col("record")
    threshold = F.col("after_days")
    streak_totals_df = (
        drop_null_dates(silver_df)
        .withColumn("start", F.when(starts_streak, flagged_date))
        .withColumn(
            "streak", F.datediff(flagged_date, F.max("start").over(ad_window)) + 1
        )
        .withColumn(
            "record",
            F.least(zero_if_null(F.max(streak).over(preceding)), F.lit(most_days)),
        )
        .groupBy(max_prior_streak)
        .agg(
            F.count_if(streak > max_prior_streak).alias("records_broken"),
            exact_sum("spend").alias("spend"),
            flagged_spend().alias("waste"),
            F.sum("conversions").alias("conversions"),
        )
    )

    def sum_if(name: str, condition: Column) -> Column:
        return zero_if_null(F.sum(F.when(condition, F.col(name))))

    def sum_savings(name: str) -> Column:
        return zero_if_null(
            to_dollars(sum_amounts(F.when(max_prior_streak >= threshold, F.col(name))))
        )

    thresholds = F.explode(F.sequence(F.lit(1), F.lit(most_days)))
    return (
        streak_totals_df.withColumn("after_days", thresholds)
        .groupBy(threshold)
        .agg(
            sum_if("records_broken", max_prior_streak == threshold - 1).alias(
                "paused_ads"
            ),
            sum_savings("spend").alias("saved_spend"),
            sum_savings("waste").alias("saved_waste"),
            sum_if("conversions", max_prior_streak >= threshold).alias(
                "lost_conversions"
            ),
        )
    )


def sweep_thresholds(
    silver_df: DataFrame,
    ctr_thresholds: Sequence[float] = (0.25, 0.5, 0.75, 1.0),
    spend_thresholds: Sequence[int] = (10, 25, 50, 100, 200),
) -> DataFrame:
    """Compute flagged row and ad counts and wasted spend for each CTR and spend threshold pair."""
    rules = [
        WasteRule(*thresholds)
        for thresholds in product(ctr_thresholds, spend_thresholds)
    ]

    def to_struct(rule: WasteRule) -> Column:
        return F.struct(
            F.lit(rule.ctr_below).alias("ctr_below"),
            F.lit(rule.spend_above).alias("spend_above"),
        )

    def matches_rule(rule: WasteRule) -> Column:
        return kpis.is_non_performing("ctr", "conversions", "spend", rule)

    metrics_df = (
        silver_df.filter(
            matches_rule(WasteRule(max(ctr_thresholds), min(spend_thresholds)))
        )
        .select("ad_id", "spend", "ctr", F.inline(F.array(*map(to_struct, rules))))
        .filter(
            (F.col("ctr") < F.col("ctr_below"))
            & (F.col("spend") > F.col("spend_above"))
        )
        .groupBy("ctr_below", "spend_above")
        .agg(
            F.count("*").alias("flagged_rows"),
            F.count_distinct("ad_id").alias("flagged_ads"),
            money_sum("spend").alias("wasted_spend"),
        )
    )
    thresholds_df = silver_df.sparkSession.tvf.inline(F.array(*map(to_struct, rules)))
    return thresholds_df.join(metrics_df, ["ctr_below", "spend_above"], "left").fillna(
        0
    )
