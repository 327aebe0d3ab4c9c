"""Synthetic ad-day records for demos and load tests, generated in parallel from a seed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.schema import RECORD_SCHEMA

CAMPAIGNS = (
    "Autumn clearance",
    "Cart reminders",
    "Loyalty club",
    "New range",
    "Newsletter drive",
    "Store opening",
    "Trial offer",
    "Video stories",
)
AUDIENCES = ("Ages 18-29", "Ages 30-44", "Ages 45-59", "Ages 60+")
CREATIVES = ("Banner", "Catalogue", "Clip", "Gallery", "Testimonial")
OBJECTIVES = ("DOWNLOADS", "PURCHASES", "SIGN_UPS", "SITE_VISITS", "VISIBILITY")
AD_SETS = 4
PAUSED_PERCENT = 20


def synthetic_ads(
    spark: SparkSession,
    num_rows: int = 500,
    seed: int = 42,
    start_date: date = date(2024, 1, 1),
    num_days: int = 90,
) -> DataFrame:
    """Generate `num_rows` valid records, one per ad, with counters that form a plausible funnel.

    Every value is derived from a hash of the seed, column name and row number, so the output is
    deterministic across clusters and retries.
    """

    def random_int(name: str, low: Column | int, high: Column | int) -> Column:
        span = F.lit(high) - F.lit(low) + 1
        return F.lit(low) + F.pmod(F.xxhash64(F.lit(seed), F.lit(name), "id"), span)

    def random_choice(name: str, choices: Sequence[str]) -> Column:
        return F.element_at(
            F.lit(list(choices)), random_int(name, 1, len(choices)).cast("int")
        )

    campaign_name = random_choice("campaign", CAMPAIGNS)
    impressions = random_int("impressions", 500, 100_000)
    clicks = random_int("clicks", 1, F.floor(impressions / 10))
    is_paused = random_int("status", 1, 100) <= PAUSED_PERCENT
    max_video_views = F.when(campaign_name.contains("Video"), impressions).otherwise(0)
    columns = {
        "ad_id": F.format_string("ad_%04d", "id"),
        "ad_set_id": F.format_string("set_%03d", random_int("ad_set_id", 1, AD_SETS)),
        "campaign_id": F.format_string(
            "campaign_%03d", random_int("campaign", 1, len(CAMPAIGNS))
        ),
        "campaign_name": campaign_name,
        "ad_set_name": random_choice("ad_set_name", AUDIENCES),
        "ad_name": random_choice("ad_name", CREATIVES),
        "objective": random_choice("objective", OBJECTIVES),
        "status": F.when(is_paused, "PAUSED").otherwise("ACTIVE"),
        "spend": random_int("spend", 500, 50_000) / 100,
        "impressions": impressions,
        "clicks": clicks,
        "conversions": random_int("conversions", 0, F.floor(clicks / 5)),
        "reach": random_int("reach", F.floor(impressions / 2), impressions),
        "video_views": random_int("video_views", 0, max_video_views),
        "date": F.date_add(
            F.lit(start_date), random_int("date", 0, num_days - 1).cast("int")
        ),
    }
    return spark.range(1, num_rows + 1).select(
        *(
            columns[field.name].cast(field.dataType).alias(field.name)
            for field in RECORD_SCHEMA
        )
    )
