"""Schemas for the ad-day record: one ad's spend and performance metrics for one day."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Record columns, in source file order.
_COLUMN_TYPES = {
    "ad_id": StringType(),
    "ad_set_id": StringType(),
    "campaign_id": StringType(),
    "campaign_name": StringType(),
    "ad_set_name": StringType(),  # the audience
    "ad_name": StringType(),  # the creative
    "objective": StringType(),
    "status": StringType(),
    "spend": DoubleType(),  # in US dollars
    "impressions": IntegerType(),
    "clicks": IntegerType(),
    "conversions": IntegerType(),
    "reach": IntegerType(),
    "video_views": IntegerType(),
    "date": DateType(),  # the reporting date
}

RECORD_SCHEMA = StructType(
    [
        StructField(name, dtype, nullable=name != "ad_id")
        for name, dtype in _COLUMN_TYPES.items()
    ]
)
BRONZE_SCHEMA = StructType(
    [*RECORD_SCHEMA, StructField("ingested_at", TimestampType())]
)

AD_DAY_KEY = ("ad_id", "date")
# Labels are the string columns other than `ad_id`; counters are the integer columns.
LABELS = tuple(
    f.name for f in RECORD_SCHEMA if f.dataType == StringType() and f.name != "ad_id"
)
COUNTERS = tuple(f.name for f in RECORD_SCHEMA if f.dataType == IntegerType())

KPIS = ("ctr", "cpc", "cpm", "conversion_rate", "cost_per_conversion")
FLAG = "is_non_performing"

RECORD_COLUMNS = tuple(RECORD_SCHEMA.names)
BRONZE_COLUMNS = tuple(BRONZE_SCHEMA.names)
CLEAN_COLUMNS = (*RECORD_COLUMNS, *KPIS, FLAG)
SILVER_COLUMNS = (*CLEAN_COLUMNS, "transformed_at")
