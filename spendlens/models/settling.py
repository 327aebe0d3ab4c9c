"""Project final totals for recent dates, allowing for late-arriving rows and restatements."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.analytics.history import compute_net_changes
from spendlens.functions.exact import sum_amounts, to_cents, zero_if_null
from spendlens.functions.kpis import DEFAULT_RULE, WasteRule, safe_divide
from spendlens.operators.cleaning import drop_null_dates


def project_settled_totals(
    bronze: DataFrame,
    as_of: date,
    settle_days: int = 28,
    rule: WasteRule = DEFAULT_RULE,
) -> DataFrame:
    """Return known and projected spend, conversions and wasted spend per date before `as_of`.

    Uses the actuarial chain-ladder method. The development factor from each age to the next is
    estimated from dates older than that age. A recent date's total is multiplied by all of its
    remaining factors, up to `settle_days`. Rows ingested after the UTC date `as_of` are excluded
    from the totals.
    """
    age = F.datediff(F.lit(as_of), "date")
    lag = F.greatest(F.datediff("load_day", "date"), F.lit(1))
    # Lags beyond `settle_days` share one bucket; rows ingested after `as_of` get a null bucket.
    lag_bucket = F.when(lag <= age, F.least(lag, F.lit(settle_days + 1)))
    changes = compute_net_changes(
        drop_null_dates(bronze).filter(age > 0),
        "date",
        lag_bucket.alias("lag"),
        rule=rule,
    )

    def known_at_step(name: str) -> Column:
        return F.when(F.col("lag") <= F.col("step"), F.col(name))

    # Already aggregated to one row per date and lag. Amounts use whole cents so sums are exact.
    cumulative_totals = (
        changes.withColumn(
            "step", F.explode(F.sequence(F.lit(1), F.lit(settle_days + 1)))
        )
        .groupBy("date", "step")
        .agg(
            to_cents(sum_amounts(known_at_step("spend"))).alias("spend"),
            F.sum(known_at_step("conversions")).cast("double").alias("conversions"),
            to_cents(sum_amounts(known_at_step("waste"))).alias("wasted_spend"),
        )
        .unpivot(["date", "step"], None, "metric", "known")
        .withColumns({"known": zero_if_null("known"), "age_days": age})
    )

    step_window = Window.partitionBy("metric", "date").orderBy("step")
    is_past_step = F.col("age_days") > F.col("step")

    def sum_over_older_dates(name: str) -> Column:
        return F.sum(F.when(is_past_step, F.col(name))).over(
            Window.partitionBy("metric", "step")
        )

    is_remaining_step = ~is_past_step & (F.col("step") < settle_days)
    unit_divisor = F.when(F.col("metric") == "conversions", 1).otherwise(100)
    return (
        cumulative_totals.withColumn("next", F.lead("known").over(step_window))
        .withColumn(
            "factor",
            safe_divide(sum_over_older_dates("next"), sum_over_older_dates("known")),
        )
        .withColumn(
            "growth",
            F.product(F.when(is_remaining_step, F.col("factor"))).over(step_window),
        )
        .filter(F.col("step") == settle_days + 1)
        .select(
            "date",
            "metric",
            "age_days",
            (F.col("known") / unit_divisor).alias("known_value"),
            F.coalesce("growth", F.lit(1.0)).alias("growth_factor"),
        )
        .withColumn("settled_estimate", F.col("known_value") * F.col("growth_factor"))
    )
