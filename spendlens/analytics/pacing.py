"""Campaign spend pacing against monthly budgets."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.exact import (
    sum_amounts,
    to_cents,
    exact_sum,
    is_finite,
    zero_if_null,
)

_CAMPAIGN_MONTH = ["campaign_id", "month"]


def compute_budget_pacing(
    silver: DataFrame, budgets: DataFrame, report_date: date, tolerance_pct: int = 10
) -> DataFrame:
    """Compute daily pacing through `report_date` for each campaign month with spend or a budget.

    `budgets` is a ledger of `campaign_id`, `month` (any date in the month) and `amount`; null and
    non-finite entries are dropped. Planned spend spreads the budget evenly across the month, and
    projected spend extrapolates month-to-date spend to month end. `pacing` is the first match of:
    `unbudgeted`, `overspent`, `ahead` or `behind` (by more than `tolerance_pct`), and `on_course`.
    """
    monthly_spend = (
        silver.dropna(subset=["campaign_id", "date"])
        .groupBy("campaign_id", F.trunc("date", "month").alias("month"), "date")
        .agg(exact_sum("spend").alias("spend"))
        # The collected map is bounded at 31 entries, one per day.
        .groupBy(*_CAMPAIGN_MONTH)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("date", "spend"))).alias(
                "spends"
            )
        )
    )
    monthly_budgets = (
        budgets.dropna(subset=_CAMPAIGN_MONTH)
        .filter(is_finite("amount"))
        .groupBy("campaign_id", F.trunc("month", "month").alias("month"))
        .agg(to_cents(exact_sum("amount")).alias("budget"))
    )
    end_date = F.least(F.last_day("month"), F.lit(report_date))
    mtd_window = Window.partitionBy(*_CAMPAIGN_MONTH).orderBy("date")
    daily_spend = (
        monthly_spend.join(monthly_budgets, _CAMPAIGN_MONTH, "full")
        .withColumn(
            "calendar",
            F.when(F.col("month") <= end_date, F.sequence("month", end_date)),
        )
        .withColumn("date", F.explode("calendar"))
        .withColumn("spend", F.try_element_at("spends", "date"))
        .withColumn("spent", zero_if_null(to_cents(sum_amounts("spend", mtd_window))))
    )

    # Both values are whole cents; compare by cross-multiplying to avoid rounding errors.
    budget = F.col("budget")
    mtd_spend = F.col("spent")
    day = F.dayofmonth("date")
    days_in_month = F.dayofmonth(F.last_day("date"))
    pacing = (
        F.when(zero_if_null(budget) <= 0, "unbudgeted")
        .when(mtd_spend > budget, "overspent")
        .when(
            100 * mtd_spend * days_in_month > (100 + tolerance_pct) * budget * day,
            "ahead",
        )
        .when(
            100 * mtd_spend * days_in_month < (100 - tolerance_pct) * budget * day,
            "behind",
        )
        .otherwise("on_course")
    )
    return daily_spend.select(
        "campaign_id",
        "date",
        (budget / 100).alias("budget"),
        (mtd_spend / 100).alias("spend_to_date"),
        (budget / 100 * day / days_in_month).alias("planned_to_date"),
        (mtd_spend / 100 * days_in_month / day).alias("projected_spend"),
        pacing.alias("pacing"),
    )
