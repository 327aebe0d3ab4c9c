"""Query entry points that run the models on a directory of deliveries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendlens.models import (
    change_points,
    conversions,
    flag_risk,
    forecast,
    recommendations,
    segments,
    smoothing,
)
from spendlens.models.creative_lift import fit_creative_lifts
from spendlens.models.response_curves import estimate_spend_elasticity
from spendlens.models.settling import project_settled_totals
from spendlens.models.survival import estimate_first_flag_survival
from spendlens.sources.deliveries import LAST_LOAD_DATE, landed, silver, silver_by_ad

# Default train/test split dates for the predictive models.
FIRST_TEST_DAY = date(2025, 3, 15)
LAST_KNOWN_DAY = date(2025, 3, 24)


def creative_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each creative's click-through rate lift, controlling for campaign effects."""
    return fit_creative_lifts(silver(spark, data_dir, "campaign_id", "ad_name"))


def spend_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's spend elasticity of impressions to show diminishing returns."""
    return estimate_spend_elasticity(silver(spark, data_dir, "campaign_id"))


def time_to_first_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of ads not yet flagged, by objective and age, to schedule reviews."""
    return estimate_first_flag_survival(silver(spark, data_dir, "objective"))


def ctr_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ads with a significant shift in click-through rate and the date of the shift."""
    return change_points.detect_ctr_change_points(silver(spark, data_dir))


def ad_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ads into five segments by spend, click-through rate and waste."""
    return segments.ad_segments(silver(spark, data_dir))


def flag_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = FIRST_TEST_DAY
) -> DataFrame:
    """Predict each active ad's risk of being non-performing the next day, before it spends."""
    return flag_risk.predict_flag_risk(silver(spark, data_dir), cutoff)


def conversion_model(
    spark: SparkSession, data_dir: str, cutoff: date = FIRST_TEST_DAY
) -> DataFrame:
    """Predict conversions from each ad-day's clicks to identify underperforming ads."""
    silver_df = silver(spark, data_dir, "campaign_id", "objective")
    return conversions.expected_conversions(silver_df, cutoff)


def campaign_spend_forecast(
    spark: SparkSession, data_dir: str, last_known: date = LAST_KNOWN_DAY
) -> DataFrame:
    """Forecast each active campaign's daily spend one week ahead, alongside actual spend."""
    return forecast.forecast_spend(silver(spark, data_dir, "campaign_id"), last_known)


def settled_totals_estimate(
    spark: SparkSession, data_dir: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Project final daily spend, conversions and waste, accounting for late-arriving rows."""
    return project_settled_totals(landed(spark, data_dir), as_of)


def smoothed_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each ad's conversion rate using a prior from ads with the same objective."""
    return smoothing.smooth_conversion_rates(silver(spark, data_dir, "objective"))


def creative_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend untried creatives that performed well for each ad set's audience or objective."""
    silver_df = silver_by_ad(
        spark, data_dir, "ad_set_id", "ad_set_name", "ad_name", "objective"
    )
    return recommendations.recommend_creatives(silver_df, tried=landed(spark, data_dir))
