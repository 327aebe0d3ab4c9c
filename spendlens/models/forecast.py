"""Forecast each campaign's daily spend one week ahead.

Campaign spend jumps whenever an ad starts or stops, while spend per ad is stable. The forecast is
therefore made per ad from its level, the median daily spend over the last week. The level is
multiplied by the sum of two shares: a carry-over share for the ad's own continued spend and a
launch share for new ads in its campaign. Both are estimated from all earlier weeks for each day
of the forecast horizon, which captures weekly seasonality.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.exact import (
    sum_amounts,
    as_double,
    exact_sum,
    money_sum,
    zero_if_null,
    round_half_up,
)
from spendlens.functions.kpis import safe_divide
from spendlens.operators.cleaning import drop_null_dates
from spendlens.session import checkpoint

_DAYS_PER_WEEK = 7
_WEEKDAYS = range(_DAYS_PER_WEEK)
_AD_KEY = ("campaign_id", "ad_id")


def _aggregate_ad_weeks(silver: DataFrame, last_known: date) -> DataFrame:
    """Aggregate daily spend, median spend and trailing inactive days per ad and week.

    Week 0 is the forecast week and week -1 ends on `last_known`.
    """
    days_ahead = F.datediff("date", F.lit(last_known)) - 1
    ad_days = (
        drop_null_dates(silver)
        .filter(F.col("campaign_id").isNotNull() & (days_ahead < _DAYS_PER_WEEK))
        .withColumns(
            {
                "week": F.floor(days_ahead / _DAYS_PER_WEEK),
                "day": F.pmod(days_ahead, _DAYS_PER_WEEK),
            }
        )
    )
    spend_by_day = [
        F.max(F.when(F.col("day") == day, F.col("spend"))) for day in _WEEKDAYS
    ]
    ad_weeks = ad_days.groupBy(*_AD_KEY, "week").agg(
        F.array(*spend_by_day).alias("spends"),
        (_DAYS_PER_WEEK - 1 - F.max("day")).alias("silent_days"),
    )
    sorted_spends = F.sort_array(F.array_compact("spends"))
    return ad_weeks.withColumn(
        "level", F.get(sorted_spends, F.shiftright(F.size(sorted_spends) - 1, 1))
    )


def _value_at_week_offset(column: str, offset: int, *partition_cols: str) -> Column:
    """Return `column` from `offset` weeks ahead in the partition, or null if that week is missing."""
    week_window = Window.partitionBy(*partition_cols).orderBy("week")
    has_row = F.lead("week", offset).over(week_window) == F.col("week") + offset
    return F.when(has_row, F.lead(column, offset).over(week_window))


def _cap_spend(spend: Column) -> Column:
    return F.least(zero_if_null(spend), F.col("ceiling"))


def _estimate_carry_over_shares(history: DataFrame) -> DataFrame:
    """Estimate next week's spend as a share of ad level, by trailing inactive days and day."""
    total_spend = exact_sum(_cap_spend(F.get("next", "day")))
    total_level = exact_sum("level")
    return (
        history.withColumn("next", _value_at_week_offset("spends", 1, *_AD_KEY))
        .filter(F.col("week") < -1)
        .withColumn("day", F.explode(F.lit(list(_WEEKDAYS))))
        .groupBy("silent_days", "day")
        .agg(
            safe_divide(as_double(total_spend), as_double(total_level)).alias(
                "carry_over_share"
            )
        )
    )


def _estimate_launch_shares(history: DataFrame) -> DataFrame:
    """Estimate next week's new-ad spend as a share of a campaign's summed ad levels, by day."""
    launch_spend = _cap_spend(F.when(F.col("is_new"), F.col("spend")))
    campaign_days = (
        history.withColumn(
            "is_new", _value_at_week_offset("level", -1, *_AD_KEY).isNull()
        )
        .select("*", F.posexplode("spends").alias("day", "spend"))
        .groupBy("campaign_id", "week", "day")
        .agg(
            exact_sum("level").alias("levels"),
            exact_sum(launch_spend).alias("launches"),
        )
    )
    total_spend = sum_amounts("next")
    total_level = sum_amounts("levels")
    return (
        campaign_days.withColumn(
            "next", _value_at_week_offset("launches", 1, "campaign_id", "day")
        )
        .filter(F.col("week") < -1)
        .groupBy("day")
        .agg(
            safe_divide(as_double(total_spend), as_double(total_level)).alias(
                "launch_share"
            )
        )
    )


def forecast_spend(
    silver: DataFrame, last_known: date, spike_factor: float = 3.0
) -> DataFrame:
    """Return forecast and actual daily spend for the week after `last_known`.

    Only campaigns active in the preceding week are included. When estimating the shares, daily
    spend is capped at `spike_factor` times the ad's level so that one-off spikes do not inflate
    every forecast. Pass infinity to disable the cap.
    """
    ad_weeks = checkpoint(_aggregate_ad_weeks(silver, last_known))
    spend_cap = round_half_up(F.col("level") * spike_factor, 2)
    history = ad_weeks.filter(F.col("week") < 0).withColumn("ceiling", spend_cap)
    is_last_known = F.col("week") == -1
    # With no history to estimate from, assume active ads continue at their current level.
    is_active = (F.col("silent_days") == 0).cast("double")
    share = F.coalesce("carry_over_share", is_active) + zero_if_null("launch_share")
    ad_days = (
        ad_weeks.filter(F.col("week") >= -1)
        .select("*", F.posexplode("spends").alias("day", "spend"))
        # Safe to broadcast: these tables have at most 49 and 7 rows, respectively.
        .join(
            F.broadcast(_estimate_carry_over_shares(history)),
            ["silent_days", "day"],
            "left",
        )
        .join(F.broadcast(_estimate_launch_shares(history)), "day", "left")
        .withColumn(
            "forecast", F.when(is_last_known, round_half_up(F.col("level") * share, 2))
        )
    )
    campaign_days = ad_days.groupBy(
        "campaign_id", F.date_add(F.lit(last_known), F.col("day") + 1).alias("date")
    ).agg(
        zero_if_null(money_sum(F.when(~is_last_known, F.col("spend")))).alias(
            "actual_spend"
        ),
        money_sum("forecast").alias("forecast_spend"),
    )
    return campaign_days.filter(F.col("forecast_spend").isNotNull())
