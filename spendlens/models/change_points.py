"""Change point detection for each ad's click-through rate (CTR)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.kpis import RATE_PLACES, safe_divide
from spendlens.operators.cleaning import drop_null_dates, has_plausible_clicks

_UNITS_PER_PERCENT = 10**RATE_PLACES


def detect_ctr_change_points(
    silver: DataFrame, min_days: int = 5, critical_t: float = 5.0
) -> DataFrame:
    """Return each ad's best change point in mean CTR, if the shift is significant.

    Every split with at least `min_days` rows on each side is evaluated in one pass of running sums.
    The best split explains the largest share of the variance in daily CTR. To account for multiple
    comparisons, its t-statistic must meet a much higher threshold than the usual 2.
    """
    ad_window = Window.partitionBy("ad_id").orderBy("date")
    preceding_window = ad_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = ad_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Scale to integers so that sums are exact and equally good splits tie exactly.
    scaled_ctr = F.rint(F.col("ctr") * _UNITS_PER_PERCENT).cast("long")
    splits = (
        drop_null_dates(silver)
        .filter(has_plausible_clicks())
        .select(
            "ad_id",
            F.col("date").alias("change_date"),
            F.count("*").over(preceding_window).alias("days_before"),
            F.sum(scaled_ctr).over(preceding_window).alias("sum_before"),
            F.count("*").over(full_window).alias("days"),
            F.sum(scaled_ctr).over(full_window).alias("sum"),
            F.sum(scaled_ctr * scaled_ctr)
            .over(full_window)
            .cast("double")
            .alias("squares"),
        )
    )

    days = F.col("days")
    days_before = F.col("days_before")
    days_after = days - days_before
    sum_after = F.col("sum") - F.col("sum_before")
    scaled_shift = (sum_after * days_before - F.col("sum_before") * days_after).cast(
        "double"
    )
    scaled_variance = F.col("squares") * days - F.col("sum").cast("double") * F.col(
        "sum"
    )
    r_squared = F.col("explained_share")
    rank_window = Window.partitionBy("ad_id").orderBy(r_squared.desc(), "change_date")
    return (
        splits.filter(F.least(days_before, days_after) >= min_days)
        .withColumn(
            "explained_share",
            safe_divide(
                scaled_shift * scaled_shift,
                scaled_variance * (days_before * days_after),
            ),
        )
        .filter(r_squared * (days - 2) >= critical_t**2 * (1 - r_squared))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") == 1)
        .select(
            "ad_id",
            "change_date",
            (F.col("sum_before") / days_before / _UNITS_PER_PERCENT).alias(
                "ctr_before"
            ),
            (sum_after / days_after / _UNITS_PER_PERCENT).alias("ctr_after"),
            "explained_share",
        )
    )
