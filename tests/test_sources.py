import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from spendlens.schema import RECORD_COLUMNS, RECORD_SCHEMA
from spendlens.sources.records import SchemaMismatch, build_bronze, conform
from spendlens.sources.synthetic import synthetic_ads
from tests.support import (
    NOON,
    assert_same_rows,
    bronze_frame,
    later,
    pull_frame,
    record,
    settings,
)


def test_conform_orders_columns_and_preserves_values(spark):
    df = pull_frame(
        spark, [record(" a ", spend=math.nan, ad_name="", clicks=-1, date=None)] * 2
    )
    reordered_df = df.select(F.lit(1).alias("extra"), *reversed(df.columns))
    assert tuple(conform(reordered_df).columns) == RECORD_COLUMNS
    assert_same_rows(conform(reordered_df).collect(), df.collect())


def test_conform_reports_all_schema_mismatches(spark):
    invalid_df = pull_frame(spark, []).withColumn("spend", F.lit("1.5")).drop("reach")
    error_pattern = "spend must be double but is string; reach .* missing"
    with pytest.raises(SchemaMismatch, match=error_pattern):
        conform(invalid_df)


def test_ingested_at_defaults_to_run_time_only_when_missing(spark):
    for create_df, expected_ingested_at in (
        (pull_frame, later(9)),
        (bronze_frame, NOON),
    ):
        bronze = build_bronze(create_df(spark, [record()]), later(9))
        assert_same_rows(
            bronze.select("ingested_at").collect(), [(expected_ingested_at,)]
        )


def test_synthetic_ads_form_a_plausible_funnel(spark):
    ads_df = synthetic_ads(spark, 12_000)
    assert ads_df.schema.simpleString() == RECORD_SCHEMA.simpleString()
    ads_pdf = ads_df.toPandas()
    assert ads_pdf.ad_id.nunique() == 12_000
    assert len(ads_pdf[["campaign_id", "campaign_name"]].drop_duplicates()) == 8
    assert (ads_pdf.date.min(), ads_pdf.date.max()) == (
        date(2024, 1, 1),
        date(2024, 3, 30),
    )
    assert ads_pdf.spend.between(5, 500).all()
    assert ads_pdf.impressions.between(500, 100_000).all()
    assert ads_pdf.clicks.between(1, ads_pdf.impressions // 10).all()
    assert ads_pdf.conversions.between(0, ads_pdf.clicks // 5).all()
    assert ads_pdf.reach.between(ads_pdf.impressions // 2, ads_pdf.impressions).all()
    assert set(ads_pdf[ads_pdf.video_views > 0].campaign_name) == {"Video stories"}
    assert (ads_pdf.status == "PAUSED").mean() == pytest.approx(0.2, abs=0.02)


def test_synthetic_ads_depend_only_on_seed(spark):
    baseline_rows = synthetic_ads(spark, 50).collect()
    with settings(spark, {"spark.sql.codegen.wholeStage": "false"}):
        assert synthetic_ads(spark, 200).collect()[:50] == baseline_rows
    assert synthetic_ads(spark, 50, seed=1).collect() != baseline_rows
