"""Timeliness checks: reporting gaps, load volume anomalies and restatement lag."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.clock import utc_day
from spendlens.functions.exact import (
    to_dollars,
    exact_sum,
    finite_or_null,
    subtract_amounts,
    zero_if_null,
)
from spendlens.functions.kpis import DEFAULT_RULE, WasteRule
from spendlens.operators.cleaning import drop_null_dates, would_be_flagged
from spendlens.operators.versions import METRIC_COLUMNS, version_metrics_struct


def reporting_gaps(bronze: DataFrame) -> DataFrame:
    """Find the ranges of missing dates between each ad's reported dates."""
    reported_dates = drop_null_dates(bronze).select("ad_id", "date").distinct()
    next_date = F.lead("date").over(Window.partitionBy("ad_id").orderBy("date"))
    gaps = reported_dates.withColumn("following", next_date).select(
        "ad_id",
        F.date_add("date", 1).alias("gap_start"),
        F.date_sub("following", 1).alias("gap_end"),
        (F.datediff("following", "date") - 1).alias("missing_days"),
    )
    return gaps.filter(F.col("missing_days") > 0)


def load_volume(
    bronze: DataFrame, lookback_loads: int = 7, min_loads: int = 3, factor: float = 1.5
) -> DataFrame:
    """Compare the rows ingested on each UTC day since the first load with a rolling baseline.

    The baseline is the median of the previous `lookback_loads` days with a load, so outages do not
    lower it. `verdict` is `missing` for zero rows, `unknown` until there are `min_loads` such days,
    `low` or `high` when the count deviates by more than `factor`, and `normal` otherwise.
    """
    loads = bronze.groupBy(utc_day("ingested_at").alias("day")).agg(
        F.count("*").alias("rows")
    )
    # Unpartitioned windows are safe here because only one row per day remains.
    day_window = Window.orderBy("day")
    lookback_window = day_window.rowsBetween(-lookback_loads, -1)
    has_history = F.count("*").over(lookback_window) >= min_loads
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    status = (
        F.when(row_count == 0, "missing")
        .when(baseline.isNull(), "unknown")
        .when(row_count * factor < baseline, "low")
        .when(row_count > baseline * factor, "high")
        .otherwise("normal")
    )
    return (
        loads.withColumn(
            "until", F.coalesce(F.date_sub(F.lead("day").over(day_window), 1), "day")
        )
        .withColumn(
            "usual_rows",
            F.when(has_history, F.percentile("rows", 0.5).over(lookback_window)),
        )
        .withColumn("load_day", F.explode(F.sequence("day", "until")))
        .withColumn(
            "row_count",
            zero_if_null(F.when(F.col("load_day") == F.col("day"), F.col("rows"))),
        )
        .select("load_day", "row_count", "usual_rows", status.alias("verdict"))
    )


def restatement_by_lag(bronze: DataFrame, rule: WasteRule = DEFAULT_RULE) -> DataFrame:
    """Compare first and current ad-day versions, grouped by the latter's ingestion lag in days."""
    earliest_first = F.struct(
        (-F.unix_micros("ingested_at")).alias("earliness"), *METRIC_COLUMNS
    )
    ad_days = (
        drop_null_dates(bronze)
        .groupBy("date", "ad_id")
        .agg(
            F.max(version_metrics_struct()).alias("current"),
            F.max(earliest_first).alias("first"),
        )
    )
    current, first = F.col("current"), F.col("first")
    comparison = ad_days.withColumns(
        {
            "lag_days": F.datediff(utc_day(current["ingested_at"]), "date"),
            "is_restated": F.unix_micros(current["ingested_at"]) != -first["earliness"],
            "is_flagged": would_be_flagged(current, rule),
            "was_flagged": would_be_flagged(first, rule),
        }
    )

    def sum_spend(version: Column) -> Column:
        return exact_sum(finite_or_null(version["spend"]))

    def sum_conversions(version: Column) -> Column:
        return zero_if_null(F.sum(version["conversions"]))

    return comparison.groupBy("lag_days").agg(
        F.count("*").alias("ad_day_count"),
        F.count_if("is_restated").alias("restated"),
        to_dollars(subtract_amounts(sum_spend(current), sum_spend(first))).alias(
            "spend_change"
        ),
        (sum_conversions(current) - sum_conversions(first)).alias("conversions_change"),
        F.count_if(F.col("is_flagged") & ~F.col("was_flagged")).alias("flags_raised"),
        F.count_if(F.col("was_flagged") & ~F.col("is_flagged")).alias("flags_cleared"),
    )
