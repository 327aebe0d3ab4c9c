"""Reallocation of each campaign's wasted spend to its converting ads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.exact import to_cents, exact_sum
from spendlens.functions.kpis import flagged_spend
from spendlens.operators.joins import join_on
from spendlens.operators.running_totals import running_totals
from spendlens.schema import FLAG
from spendlens.session import checkpoint


def _compute_allocation_rates(ads: DataFrame, max_increase: float) -> DataFrame:
    """Compute the rate, in cents per conversion, that allocates each campaign's freed budget.

    Ads reach their caps in ascending order of cap per conversion. Each ad gives a candidate rate,
    assuming only the preceding ads are capped: remaining budget divided by remaining conversions.
    A wrong assumption overstates the amount allocated and so underestimates the rate, which makes
    the maximum candidate the correct one. If the freed budget exceeds the sum of all caps, that
    rate caps every ad.
    """
    converting_ads = ads.filter(F.col("conversions") > 0).withColumn(
        "headroom", F.col("kept") / F.col("conversions")
    )
    ranked_ads = running_totals(
        converting_ads,
        order=["headroom", "ad_id"],
        amounts=["kept", "conversions"],
        group=["campaign_id"],
    )
    freed_budgets = ads.groupBy("campaign_id").agg(F.sum("freed").alias("pool"))
    remaining_budget = F.col("pool") - F.col("kept_before") * max_increase
    remaining_conversions = F.col("conversions_total") - F.col("conversions_before")
    return (
        join_on(ranked_ads, freed_budgets, ["campaign_id"])
        .groupBy("campaign_id")
        .agg(F.max(remaining_budget / remaining_conversions).alias("rate"))
    )


def reallocate_budget(silver: DataFrame, max_increase: float = 0.5) -> DataFrame:
    """Reallocate each campaign's flagged spend across its ads in proportion to conversions.

    Each ad's allocation is capped at `max_increase` times its unflagged spend; any excess is
    redistributed to the other ads.
    """
    ads = checkpoint(
        silver.filter(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", "ad_id")
        .agg(
            F.sum("conversions").alias("conversions"),
            to_cents(flagged_spend()).alias("freed"),
            to_cents(
                exact_sum(F.when(~F.col(FLAG), F.col("spend")).otherwise(0.0))
            ).alias("kept"),
        )
    )
    allocation = (
        F.least(F.col("kept") * max_increase, F.col("rate") * F.col("conversions"))
        / 100
    )
    return join_on(
        ads, _compute_allocation_rates(ads, max_increase), ["campaign_id"], "left"
    ).select(
        "campaign_id",
        "ad_id",
        "conversions",
        (F.col("freed") / 100).alias("freed_spend"),
        (F.col("kept") / 100).alias("kept_spend"),
        F.when(F.col("conversions") > 0, allocation)
        .otherwise(0.0)
        .alias("extra_spend"),
    )
