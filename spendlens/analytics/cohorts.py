"""Cohort analysis of ads by launch week."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.exact import sum_amounts, to_dollars, exact_sum
from spendlens.functions.kpis import flagged_spend, safe_divide
from spendlens.operators.cleaning import drop_null_dates


def launch_cohorts(silver: DataFrame) -> DataFrame:
    """Compute ad retention, spend and waste for each launch cohort by age in weeks.

    An ad's launch date is its first date in silver; `launch_week` is that week's Monday, and
    `age_weeks` counts whole weeks since the ad's own launch. Comparing cohorts at the same age
    shows whether newer ads outperform older ones.

    Ads active on the table's earliest date have an unknown age. They form a separate cohort,
    marked `already_running`, with a null launch week and ages measured from that date.
    """
    counter_aggs = [
        F.sum(name).alias(name) for name in ("impressions", "clicks", "conversions")
    ]
    aggs = [
        sum_amounts("spend").alias("spend"),
        sum_amounts("waste").alias("waste"),
        *counter_aggs,
    ]
    age_weeks = F.floor(F.datediff("date", "launch") / 7).cast("int")
    daily_cohorts = (
        drop_null_dates(silver)
        .withColumn("launch", F.min("date").over(Window.partitionBy("ad_id")))
        .groupBy("ad_id", "launch", age_weeks.alias("age_weeks"))
        .agg(
            exact_sum("spend").alias("spend"),
            flagged_spend().alias("waste"),
            *counter_aggs
        )
        .groupBy("launch", "age_weeks")
        .agg(F.count("*").alias("running_ads"), *aggs)
    )
    # An unpartitioned window is safe here: there is only one row per launch date and age in weeks.
    is_already_running = F.col("launch") == F.min("launch").over(Window.partitionBy())
    weekly_cohorts = (
        daily_cohorts.withColumn("already_running", is_already_running)
        .withColumn(
            "launch_week", F.when(~F.col("already_running"), F.trunc("launch", "week"))
        )
        .groupBy("already_running", "launch_week", "age_weeks")
        .agg(F.sum("running_ads").alias("running_ads"), *aggs)
    )
    # Every ad is active at age 0, so the maximum weekly count is the cohort size.
    cohort_size = F.max("running_ads").over(Window.partitionBy("launch_week"))
    return weekly_cohorts.select(
        "already_running",
        "launch_week",
        "age_weeks",
        "running_ads",
        (F.col("running_ads") / cohort_size).alias("running_share"),
        to_dollars("spend").alias("spend"),
        to_dollars("waste").alias("wasted_spend"),
        "conversions",
        (safe_divide("clicks", "impressions") * 100).alias("ctr"),
    )
