"""Ad-level analytics: lifetime totals, anomalies, trends and peer comparisons."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from spendlens.functions import kpis
from spendlens.functions.exact import (
    to_cents,
    to_dollars,
    exact_sum,
    money_sum,
    zero_if_null,
)
from spendlens.functions.kpis import DEFAULT_RULE, WasteRule, safe_divide
from spendlens.operators.cleaning import drop_null_dates, has_plausible_clicks
from spendlens.operators.joins import join_on
from spendlens.operators.running_totals import running_totals
from spendlens.session import checkpoint

# Decimal type for daily spend, with headroom to add and multiply without precision loss. Values of
# 10^15 or more are compared as doubles.
_DAILY_SPEND_TYPE = DecimalType(33, 18)


def summarize_ad_lifetimes(
    silver: DataFrame, rule: WasteRule = DEFAULT_RULE
) -> DataFrame:
    """Return each ad's lifetime totals, latest campaign and status, and non-performing flag.

    Applying `rule` to the totals catches ads whose daily spend is too low for any day to be flagged.
    """
    latest = F.max(F.struct("date", "campaign_id", "status"))
    ad_totals = silver.groupBy("ad_id").agg(
        latest["campaign_id"].alias("campaign_id"),
        latest["status"].alias("status"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("day_count"),
        kpis.flagged_count().alias("flagged_days"),
        money_sum("spend").alias("spend"),
        *(F.sum(name).alias(name) for name in ("impressions", "clicks", "conversions")),
        to_dollars(kpis.flagged_spend()).alias("wasted_spend"),
    )
    return ad_totals.withColumn("ctr", kpis.ctr("clicks", "impressions")).withColumn(
        "lifetime_non_performing",
        kpis.is_non_performing("ctr", "conversions", "spend", rule),
    )


def spend_spikes(
    silver: DataFrame,
    factor: int = 3,
    lookback_days: int = 14,
    min_baseline_days: int = 7,
) -> DataFrame:
    """Return the days on which an ad's spend exceeded `factor` times its trailing median."""
    lookback_window = (
        Window.partitionBy("ad_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-lookback_days, -1)
    )
    candidates = (
        drop_null_dates(silver)
        .withColumn("baseline", F.collect_list("spend").over(lookback_window))
        .withColumn("baseline_days", F.size("baseline"))
        .filter(F.col("baseline_days") >= min_baseline_days)
        # Cheap, conservative pre-filter: most rows skip the sort and decimal arithmetic below.
        .filter(F.col("spend") > F.array_min("baseline") * (factor * 0.999))
        .withColumn("baseline", F.sort_array("baseline"))
    )

    def middle(offset: int) -> Column:
        return F.get("baseline", F.shiftright(F.col("baseline_days") - offset, 1))

    twice_median = middle(1).try_cast(_DAILY_SPEND_TYPE) + middle(0).try_cast(
        _DAILY_SPEND_TYPE
    )
    twice_spend = F.col("spend").try_cast(_DAILY_SPEND_TYPE) * 2
    median = F.coalesce(twice_median.cast("double") / 2, middle(1) / 2 + middle(0) / 2)
    is_spike = F.coalesce(
        twice_spend > twice_median * factor, F.col("spend") > median * factor
    )
    return candidates.filter(is_spike).select(
        "ad_id",
        "date",
        "campaign_id",
        "spend",
        "baseline_days",
        median.alias("baseline_median"),
        (F.col("spend") / median).alias("spike_ratio"),
    )


def detect_creative_fatigue(
    silver: DataFrame, sample_days: int = 7, min_ctr_ratio: Decimal = Decimal("0.7")
) -> DataFrame:
    """Compute each ad's CTR over its first and last `sample_days` rows, plus its CTR slope.

    An ad is fatigued when its late CTR is less than `min_ctr_ratio` times its early CTR.
    """
    ad_window = Window.partitionBy("ad_id").orderBy("date")
    ad_days = drop_null_dates(silver).withColumns(
        {
            "early": F.lag("date", sample_days).over(ad_window).isNull(),
            "late": F.lead("date", sample_days).over(ad_window).isNull(),
        }
    )

    def sum_in(name: str, period: str) -> Column:
        return F.sum(F.when(F.col(period), F.col(name)))

    def compute_ctr(period: str) -> Column:
        return (sum_in("clicks", period) / sum_in("impressions", period) * 100).alias(
            f"{period}_ctr"
        )

    # Compare the two rates by cross-multiplying as decimals to avoid rounding errors.
    late = sum_in("clicks", "late").cast("decimal(15,0)") * sum_in(
        "impressions", "early"
    )
    early = sum_in("clicks", "early").cast("decimal(15,0)") * sum_in(
        "impressions", "late"
    )
    slope = F.regr_slope("ctr", F.unix_date("date"))
    ad_trends = ad_days.groupBy("ad_id").agg(
        F.count("*").alias("day_count"),
        compute_ctr("early"),
        compute_ctr("late"),
        F.when(F.min("ctr") < F.max("ctr"), slope).otherwise(0.0).alias("ctr_slope"),
        ((early > 0) & (late < early * F.lit(min_ctr_ratio))).alias("is_fatigued"),
    )
    return ad_trends.filter(F.col("day_count") >= 2 * sample_days)


def run_ctr_z_test(silver: DataFrame, critical_z: float = 1.96) -> DataFrame:
    """Run a two-proportion z-test of each ad's CTR against the rest of its ad set."""
    ad_totals = (
        silver.filter(F.col("ad_set_id").isNotNull() & has_plausible_clicks())
        .groupBy("ad_set_id", "ad_id")
        .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    )
    ad_set_totals = ad_totals.groupBy("ad_set_id").agg(
        F.sum("impressions").alias("set_impressions"),
        F.sum("clicks").alias("set_clicks"),
    )
    joined = join_on(ad_totals, ad_set_totals, ["ad_set_id"]).withColumns(
        {
            "rest_impressions": F.col("set_impressions") - F.col("impressions"),
            "rest_clicks": F.col("set_clicks") - F.col("clicks"),
        }
    )
    pooled_ctr = F.col("set_clicks") / F.col("set_impressions")
    inverse_sizes = 1 / F.col("impressions") + safe_divide(F.lit(1), "rest_impressions")
    variance = pooled_ctr * (1 - pooled_ctr) * inverse_sizes
    ctr_diff = safe_divide("clicks", "impressions") - safe_divide(
        "rest_clicks", "rest_impressions"
    )
    verdict = (
        F.when(F.col("z_score") > critical_z, "better")
        .when(F.col("z_score") < -critical_z, "worse")
        .otherwise("unclear")
    )
    return (
        joined.withColumn("z_score", safe_divide(ctr_diff, F.sqrt(variance)))
        .withColumn("verdict", verdict)
        .drop("set_impressions", "set_clicks")
    )


def rank_by_cost_per_conversion(silver: DataFrame) -> DataFrame:
    """Compute each ad's rank and percentile by cost per conversion within its objective.

    The data can be heavily skewed towards one objective, with many ties, so ranks are derived from
    the ad count at each distinct cost. Ads without conversions tie for last place.
    """
    # Exact half-up rounding: add half the divisor, then drop the remainder.
    dividend = 2 * F.col("spend") + F.col("conversions")
    divisor = 2 * F.col("conversions")
    cost_in_cents = safe_divide(dividend - F.try_mod(dividend, divisor), divisor)
    ad_costs = checkpoint(
        silver.groupBy("objective", "ad_id")
        .agg(
            to_cents(exact_sum("spend")).alias("spend"),
            F.sum("conversions").alias("conversions"),
        )
        .withColumn("cost_per_conversion", cost_in_cents / 100)
        .withColumn("spend", F.col("spend") / 100)
    )
    rank_keys = ["objective", "cost_per_conversion"]
    cumulative_counts = running_totals(
        ad_costs.groupBy(*rank_keys).agg(F.count("*").alias("ads")),
        order=[F.asc_nulls_last("cost_per_conversion")],
        amounts=["ads"],
        group=["objective"],
    )
    ranks = cumulative_counts.select(
        *rank_keys,
        (F.col("ads_before") + 1).alias("cost_rank"),
        zero_if_null(safe_divide("ads_before", F.col("ads_total") - 1)).alias(
            "cost_percentile"
        ),
    )
    return join_on(ad_costs, ranks, rank_keys)
