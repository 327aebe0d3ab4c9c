"""Decomposition of week-over-week changes in a campaign's cost per conversion.

Cost per conversion is the product of three factors: cost per impression, impressions per click,
and clicks per conversion. These reflect the auction, the creative and the landing page,
respectively. The logarithmic mean Divisia index (LMDI; Ang, 2005) attributes a change to these
factors with no residual.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.exact import money_sum
from spendlens.operators.cleaning import drop_null_dates
from spendlens.operators.subtotals import REPORTED_COUNTERS

# Maps each effect column to the (numerator, denominator) of its factor.
EFFECTS = {
    "price_effect": ("spend", "impressions"),
    "click_rate_effect": ("impressions", "clicks"),
    "conversion_rate_effect": ("clicks", "conversions"),
}


def _logarithmic_mean(a: Column, b: Column) -> Column:
    return F.when(F.abs(a / b - 1) < 1e-9, a).otherwise((a - b) / F.ln(a / b))


def decompose_cost_changes(silver: DataFrame) -> DataFrame:
    """Decompose each campaign's weekly change in cost per conversion into dollars per factor.

    Weeks start on Monday. Both the current and prior week must have spend, clicks and conversions.
    """
    metric_cols = ("spend", *REPORTED_COUNTERS)
    weekly_totals = (
        drop_null_dates(silver)
        .groupBy("campaign_id", F.trunc("date", "week").alias("week_start"))
        .agg(
            money_sum("spend").alias("spend"),
            *(F.sum(c).alias(c) for c in REPORTED_COUNTERS),
        )
        .filter(F.least(*metric_cols) > 0)
        .withColumn("now", F.struct("week_start", *metric_cols))
    )
    curr, prev = F.col("now"), F.col("before")
    campaign_window = Window.partitionBy("campaign_id").orderBy("week_start")
    week_pairs = weekly_totals.withColumn(
        "before", F.lag(curr).over(campaign_window)
    ).filter(F.datediff("week_start", "before.week_start") == 7)

    cost, previous_cost = (week["spend"] / week["conversions"] for week in (curr, prev))
    weight = _logarithmic_mean(cost, previous_cost)
    return week_pairs.select(
        "campaign_id",
        "week_start",
        cost.alias("cost_per_conversion"),
        previous_cost.alias("previous_cost_per_conversion"),
        *(
            (
                weight * F.ln((curr[num] / curr[denom]) / (prev[num] / prev[denom]))
            ).alias(effect)
            for effect, (num, denom) in EFFECTS.items()
        ),
    )
