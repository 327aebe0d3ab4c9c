"""Expected conversions per ad-day, given its clicks."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.exact import zero_if_null
from spendlens.functions.kpis import safe_divide
from spendlens.operators.cleaning import drop_null_dates, has_plausible_clicks
from spendlens.operators.joins import join_on
from spendlens.session import checkpoint

# Prior strength: the weight of the parent group's rate, as a pseudo-count of conversions.
PRIOR_CONVERSIONS = 4

_EVIDENCE_COLUMNS = ("known_clicks", "known_conversions")


def _posterior_rate() -> Column:
    """Return the gamma-Poisson posterior mean, using `rate` as the prior mean."""
    expected = F.col("known_clicks") * F.col("rate")
    adjustment = (F.col("known_conversions") + PRIOR_CONVERSIONS) / (
        expected + PRIOR_CONVERSIONS
    )
    return F.col("rate") * adjustment


def _estimate_campaign_rates(ad_days: DataFrame) -> DataFrame:
    """Estimate conversion rates by updating the global rate per objective, then per campaign."""
    sum_exprs = [F.sum(name).alias(name) for name in _EVIDENCE_COLUMNS]
    totals = checkpoint(ad_days.groupBy("objective", "campaign_id").agg(*sum_exprs))
    overall = totals.agg(
        zero_if_null(safe_divide(F.sum("known_conversions"), F.sum("known_clicks")))
    ).first()
    rates = totals.select("objective", "campaign_id", F.lit(overall[0]).alias("rate"))
    for level in ("objective", "campaign_id"):
        rates = join_on(rates, totals.groupBy(level).agg(*sum_exprs), [level])
        rates = rates.withColumn("rate", _posterior_rate()).drop(*_EVIDENCE_COLUMNS)
    return rates


def expected_conversions(silver: DataFrame, cutoff: date) -> DataFrame:
    """Fit conversion rates on data before `cutoff` and apply them to clicks on or after it.

    Each ad's rate is shrunk towards its campaign's rate, less so as the ad accumulates history.
    New ads and campaigns fall back to their parent group's rate.
    """
    is_valid = (
        has_plausible_clicks() & (F.col("clicks") > 0) & (F.col("conversions") >= 0)
    )
    # Only totals are needed before the cutoff, so aggregate those days under a null date.
    prediction_date = F.when(F.col("date") >= cutoff, F.col("date"))
    is_training = F.isnull("date")
    ad_days = checkpoint(
        drop_null_dates(silver)
        .filter(is_valid)
        .groupBy("ad_id", prediction_date.alias("date"), "objective", "campaign_id")
        .agg(F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions"))
    ).withColumns(
        {
            "known_clicks": F.when(is_training, F.col("clicks")).otherwise(0),
            "known_conversions": F.when(is_training, F.col("conversions")).otherwise(0),
        }
    )
    ad_window = Window.partitionBy("ad_id")
    prediction_days = ad_days.withColumns(
        {name: F.sum(name).over(ad_window) for name in _EVIDENCE_COLUMNS}
    ).filter(~is_training)
    return join_on(
        prediction_days, _estimate_campaign_rates(ad_days), ["objective", "campaign_id"]
    ).select(
        "ad_id",
        "date",
        F.col("clicks").cast("int"),
        F.col("conversions").cast("int"),
        (F.col("clicks") * _posterior_rate()).alias("expected_conversions"),
    )
