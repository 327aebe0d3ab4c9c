"""Survival analysis of the time until an ad is first flagged as non-performing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.operators.cleaning import drop_null_dates
from spendlens.schema import FLAG
from spendlens.session import checkpoint


def estimate_first_flag_survival(silver: DataFrame) -> DataFrame:
    """Return the Kaplan-Meier share of ads still unflagged, by objective and age in days.

    Ads that were never flagged, whether stopped or still running, are right-censored on their last
    day. Treating them as permanently unflagged would bias the estimate in favour of newer ads.
    There is one row for each age at which an ad is first flagged or censored. An ad that changes
    objective counts as a new ad under the new objective.

    Ads active on the table's first date have an unknown launch date. They get separate curves,
    marked `already_running`, with ages measured from that first date.
    """
    ad_lifetimes = (
        drop_null_dates(silver)
        .groupBy("objective", "ad_id")
        .agg(
            F.min("date").alias("launch"),
            F.min(F.when(F.col(FLAG), F.col("date"))).alias("first_flag"),
            F.max("date").alias("last_seen"),
        )
    )
    exit_age = F.datediff(F.coalesce("first_flag", "last_seen"), "launch")
    exits_by_cohort = checkpoint(
        ad_lifetimes.groupBy("objective", "launch", exit_age.alias("age_days")).agg(
            F.count("*").alias("exits"), F.count("first_flag").alias("newly_flagged")
        )
    )
    first_date = exits_by_cohort.agg(F.min("launch")).scalar()
    curve_keys = ("objective", "already_running")
    exits_by_age = (
        exits_by_cohort.withColumn("already_running", F.col("launch") == first_date)
        .groupBy(*curve_keys, "age_days")
        .agg(*(F.sum(name).alias(name) for name in ("exits", "newly_flagged")))
    )
    # Window partitions are small: each curve has at most one row per day of age.
    age_window = Window.partitionBy(*curve_keys).orderBy("age_days")
    at_risk_window = age_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    return exits_by_age.withColumn(
        "ads_at_risk", F.sum("exits").over(at_risk_window)
    ).select(
        *curve_keys,
        "age_days",
        "ads_at_risk",
        "newly_flagged",
        F.product(1 - F.col("newly_flagged") / F.col("ads_at_risk"))
        .over(age_window)
        .alias("unflagged_share"),
    )
