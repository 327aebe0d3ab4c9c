"""Tests for the silver cleaning rules and the four gold reports against hand-computed results."""

import math
import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from spendlens.functions import kpis
from spendlens.functions.kpis import WasteRule
from spendlens.operators import cleaning, glances, reports, versions
from spendlens.schema import AD_DAY_KEY, FLAG, KPIS, SILVER_COLUMNS
from spendlens.sources import deliveries
from tests.support import (
    assert_same_rows,
    bronze_frame,
    day,
    later,
    record,
    values,
    non_performing_record,
)

COLUMNS = (
    "ad_id date campaign_id objective spend impressions clicks conversions".split()
)
EDGE_CASES = [
    ("ordinary", day(1), "c1", "A", 100.0, 10000, 200, 10),
    ("ordinary", day(1), "c1", "A", 40.0, 4000, 80, 4),
    ("ordinary", day(2), "c1", "A", 20.0, 1000, 50, 5),
    ("flagged", day(1), "c1", "A", 80.0, 10000, 20, 0),
    ("spend on limit", day(1), "c1", "A", 50.0, 10000, 20, 0),
    ("ctr on limit", day(1), "c1", "A", 60.0, 10000, 50, 0),
    ("converted once", day(2), "c1", "B", 60.0, 10000, 10, 1),
    ("null counters", day(2), "c2", "A", 75.0, 5000, None, None),
    ("ctr rounds up", day(2), "c2", "A", 90.0, 100001, 500, 0),
    ("cpc on tie", day(2), "c2", "A", 2.01, 1000, 2, 0),
    ("zero spend", day(1), "c2", "A", 0.0, 1000, 10, 1),
    ("negative spend", day(1), "c2", "A", -5.0, 1000, 10, 1),
    ("null spend", day(1), "c2", "A", None, 1000, 10, 1),
    ("null impressions", day(1), "c2", "A", 10.0, None, 10, 1),
    ("invalid wins", day(1), "c2", "A", 70.0, 0, 0, 0),
    ("invalid wins", day(1), "c2", "A", 30.0, 1000, 10, 1),
    ("null keys", None, None, "A", 10.0, 1000, 10, 1),
]


@pytest.fixture(scope="module")
def bronze(spark):
    return bronze_frame(
        spark, [record(**dict(zip(COLUMNS, case))) for case in EDGE_CASES]
    )


@pytest.fixture(scope="module")
def silver(bronze):
    return cleaning.build_silver(bronze)


def build_silver_from_records(spark, *records):
    return cleaning.build_silver(bronze_frame(spark, records))


def test_silver_kpis_and_flag(silver):
    assert tuple(silver.columns) == SILVER_COLUMNS
    assert_same_rows(
        values(silver, *AD_DAY_KEY, *KPIS, FLAG),
        [
            ("ordinary", day(1), 2.0, 0.5, 10.0, 5.0, 10.0, False),
            ("ordinary", day(2), 5.0, 0.4, 20.0, 10.0, 4.0, False),
            ("flagged", day(1), 0.2, 4.0, 8.0, 0.0, None, True),
            ("spend on limit", day(1), 0.2, 2.5, 5.0, 0.0, None, False),
            ("ctr on limit", day(1), 0.5, 1.2, 6.0, 0.0, None, False),
            ("converted once", day(2), 0.1, 6.0, 6.0, 10.0, 60.0, False),
            ("null counters", day(2), 0.0, None, 15.0, 0.0, None, True),
            ("ctr rounds up", day(2), 0.5, 0.18, 0.9, 0.0, None, False),
            ("cpc on tie", day(2), 0.2, 1.01, 2.01, 0.0, None, False),
            ("null keys", None, 1.0, 1.0, 10.0, 10.0, 10.0, False),
        ],
    )


def test_step_counts(bronze):
    assert tuple(cleaning.count_rows_by_step(bronze).first()) == (17, 15, 12, 10, 2)


def test_rejects_account_for_every_dropped_row(bronze):
    assert_same_rows(
        values(cleaning.get_rejected_rows(bronze), "ad_id", "spend", "reason"),
        [
            ("ordinary", 40.0, "duplicate"),
            ("zero spend", 0.0, "invalid_spend"),
            ("negative spend", -5.0, "invalid_spend"),
            ("null spend", None, "invalid_spend"),
            ("null impressions", 10.0, "invalid_impressions"),
            ("invalid wins", 70.0, "invalid_impressions"),
            ("invalid wins", 30.0, "duplicate"),
        ],
    )


def test_campaign_summary(silver):
    assert_same_rows(
        reports.campaign_summary(silver).drop("campaign_name").collect(),
        [
            ("c1", "A", 310.0, 41000, 340, 15, 1.58, 1.72, 9.8, 3.0, 5, 1, 62.0),
            ("c1", "B", 60.0, 10000, 10, 1, 0.1, 6.0, 6.0, 10.0, 1, 0, 0.0),
            ("c2", "A", 167.01, 106001, 502, 0, 0.2333, 0.6, 5.97, 0.0, 3, 1, 55.67),
            (None, "A", 10.0, 1000, 10, 1, 1.0, 1.0, 10.0, 10.0, 1, 0, 0.0),
        ],
    )


def test_daily_trend_sorts_null_dates_first(silver):
    assert values(reports.daily_trend(silver), "*") == [
        (None, 10.0, 1000, 10, 1, 1.0),
        (day(1), 290.0, 40000, 290, 10, 0.725),
        (day(2), 247.01, 117001, 562, 6, 1.16),
    ]


def test_latest_days_sorts_null_dates_last(silver):
    trend_df = reports.daily_trend(silver)
    assert values(reports.latest_days(trend_df), "date") == [
        (day(2),),
        (day(1),),
        (None,),
    ]
    assert values(reports.latest_days(trend_df, 1), "date") == [(day(2),)]


@pytest.mark.parametrize(("last_spend", "days"), [(5.0, [9, 3, 2]), (0.0, [3, 2, 1])])
def test_latest_days_excludes_day_restated_to_zero_spend(spark, last_spend, days):
    rows = [record(date=day(day_number)) for day_number in (1, 2, 3, 9)]
    rows.append(record(date=day(9), spend=last_spend, ingested_at=later(1)))
    latest_df = glances.latest_days(bronze_frame(spark, rows), count=3)
    assert values(latest_df, "date") == [(day(day_number),) for day_number in days]


def test_kpi_summary_reports_actual_wasted_spend(silver):
    summary = reports.kpi_summary(silver).first()
    assert tuple(summary) == (
        547.01,
        158001,
        862,
        17,
        0.97,
        1.87,
        8.29,
        2,
        10,
        2,
        155.0,
    )


def test_kpi_summary_of_empty_input_has_zero_counts_and_null_metrics(spark):
    summary = (
        reports.kpi_summary(build_silver_from_records(spark, record(spend=0.0)))
        .first()
        .asDict()
    )
    assert {k: v for k, v in summary.items() if v is not None} == {
        "total_campaigns": 0,
        "total_ads": 0,
    }


def test_wasted_spend_is_zero_when_nothing_is_flagged(spark):
    assert (
        reports.kpi_summary(build_silver_from_records(spark, record()))
        .first()
        .total_wasted_spend
        == 0.0
    )


def test_non_performing_ads_are_sorted_by_spend_desc_then_id_and_date(spark):
    expected = [("z", day(5)), ("a", day(1)), ("a", day(2)), ("a", None), ("b", day(1))]
    records = [
        non_performing_record(ad, date=d, spend=99.0 if ad == "z" else 60.0)
        for ad, d in expected
    ]
    silver = build_silver_from_records(spark, record("fine"), *reversed(records))
    assert values(reports.non_performing_ads(silver), *AD_DAY_KEY) == expected
    assert values(reports.top_non_performing(silver, 2), *AD_DAY_KEY) == expected[:2]


def test_silver_keeps_implausible_counters_and_drops_non_finite_spend(spark):
    silver = build_silver_from_records(
        spark,
        record("negative clicks", clicks=-5, conversions=0),
        record("no click", clicks=0, conversions=4, reach=None, video_views=None),
        record("nan", spend=math.nan),
        record("infinite", spend=math.inf),
    )
    assert_same_rows(
        values(silver, "ad_id", "reach", "video_views", *KPIS, FLAG),
        [
            ("negative clicks", 8000, 0, -0.05, None, 10.0, 0.0, None, True),
            ("no click", 0, 0, 0.0, None, 10.0, 0.0, 25.0, False),
        ],
    )


def test_waste_rule_is_configurable(bronze):
    silver = cleaning.build_silver(
        bronze, rule=WasteRule(ctr_below=0.6, spend_above=85)
    )
    assert values(reports.flagged(silver), "ad_id") == [("ctr rounds up",)]


def test_kpis_handle_zero_impressions_and_null_clicks(spark):
    raw_df = bronze_frame(spark, [record(impressions=0, clicks=None)])
    ctr = kpis.ctr("clicks", "impressions")
    flag = kpis.is_non_performing(ctr, F.lit(0), "spend")
    assert values(raw_df, ctr, kpis.cpm("spend", "impressions"), flag) == [
        (None, None, False)
    ]


def test_audit_timestamp_defaults_to_current_time(spark):
    timestamp = (
        cleaning.add_audit_timestamp(spark.range(1), "at").first().at.astimezone(UTC)
    )
    assert abs(datetime.now(UTC) - timestamp) < timedelta(minutes=1)


def test_version_precedence(spark):
    version_pairs = [
        ({"ingested_at": later(1), "spend": 0.0}, {"spend": 500.0}),
        ({"spend": math.nan}, {"spend": math.inf}),
        ({"spend": -1.0}, {"spend": None}),
        ({"spend": -0.0, "impressions": 2}, {"spend": 0.0, "impressions": 1}),
        ({"video_views": 1, "ad_set_id": "z"}, {"ad_set_id": "a"}),
        ({"campaign_name": "z"}, {"campaign_name": None}),
        ({"ad_name": "ｚ"}, {"ad_name": "\U0001f331"}),
        ({"status": "PAUSED", "date": None}, {"status": "active", "date": None}),
    ]
    current, superseded = (
        [record(str(i), **pair[position]) for i, pair in enumerate(version_pairs)]
        for position in (0, 1)
    )
    rows = current * 2 + superseded
    random.Random(1).shuffle(rows)
    bronze = bronze_frame(spark, rows).repartition(5)
    expected_df = bronze_frame(spark, current)
    assert_same_rows(versions.current_versions(bronze).collect(), expected_df.collect())
    marked_rows = versions.mark_current(bronze).collect()
    assert len(marked_rows) == len(rows)
    assert_same_rows(
        [row[:-1] for row in marked_rows if row.is_current], expected_df.collect()
    )


@pytest.mark.parametrize("column", ["spend", "conversions", "campaign_id", "objective"])
def test_column_pruning_does_not_change_current_values(spark, awkward_data, column):
    bronze = deliveries.landed(spark, awkward_data)
    assert_same_rows(
        versions.current_values(bronze, [column]).collect(),
        values(versions.current_versions(bronze), *AD_DAY_KEY, column),
    )


def test_compaction_does_not_change_silver(spark, awkward_data):
    bronze = deliveries.landed(spark, awkward_data)
    compacted_df = versions.compact(bronze).drop("versions")
    assert_same_rows(
        *(
            cleaning.build_silver(df, later(0)).collect()
            for df in (compacted_df, bronze)
        )
    )
