"""Edge-case tests for analytics and data quality checks, with hand-calculated expected values.

Unless a test overrides them, a record has a spend of 100, 10,000 impressions, 200 clicks and 10
conversions, and a non-performing record has 1 click and no conversions.
"""

import hashlib
import math
from datetime import timedelta

import pytest

from spendlens.analytics import ads, campaigns, history, pacing, waste
from spendlens.models.creative_lift import fit_creative_lifts
from spendlens.models.response_curves import estimate_spend_elasticity
from spendlens.models.settling import project_settled_totals
from spendlens.operators import glances
from spendlens.plans import queries as plans
from spendlens.quality import audit, consistency, profile, timeliness
from spendlens.sources.deliveries import RUN_TIME
from tests.support import (
    assert_same_rows,
    bronze_frame,
    budgets_frame,
    day,
    export_lines,
    later,
    record,
    silver_frame,
    values,
    non_performing_record,
    write_deliveries,
)


def assert_result_rows_equal(result_df, expected):
    assert_same_rows(result_df.collect(), expected, tolerance=1e-12)


def test_preview_returns_ten_valid_rows_ordered_by_ad_with_null_dates_last(spark):
    rows = [record("a", date=day(n)) for n in range(1, 12)]
    rows += [
        non_performing_record("B", date=None, clicks=None),
        record("B", spend=1.005, clicks=1),
    ]
    rows += [record("A", spend=0.0)]
    assert values(glances.preview_kpis(bronze_frame(spark, rows)), "*") == [
        ("B", "Spring", 1.005, 10_000, 1, 0.01, 1.01, 0.1, 10, 1000.0, False),
        ("B", "Spring", 100.0, 10_000, 0, 0.0, None, 10.0, 0, 0.0, True),
        *[("a", "Spring", 100.0, 10_000, 200, 2.0, 0.5, 10.0, 10, 5.0, False)] * 8,
    ]


def test_refresh_from_exports_deduplicates_ad_days_across_formats(spark, tmp_path):
    # Synthetic data; the last line of each format is intentionally malformed.
    csv = [
        "a,,c,,,,,,999,1000,9,9,,,2025-01-01",
        "b,,c,,,,,,10,100,4,1,,,2025-01-01",
        "b,,c",
    ]
    restated = '"campaign_id":"c","campaign_name":"","spend":60,"impressions":1000'
    json = [f'{{"ad_id":"a",{restated},"date":"2025-01-01"}}'] * 2 + [
        '{"ad_id":"z","spend":"x"}'
    ]
    input_dir = write_deliveries(
        tmp_path,
        ad_csv_lines=export_lines(csv),
        ad_json_lines=export_lines(json, received_at=later(1)),
    )
    assert_result_rows_equal(
        plans.refresh_from_exports(spark, input_dir),
        [
            (
                "c",
                "",
                None,
                60.0,
                1000,
                0,
                0,
                0.0,
                None,
                60.0,
                0.0,
                1,
                1,
                60.0,
                RUN_TIME,
            ),
            (
                "c",
                None,
                None,
                10.0,
                100,
                4,
                1,
                4.0,
                2.5,
                100.0,
                25.0,
                1,
                0,
                0.0,
                RUN_TIME,
            ),
        ],
    )


@pytest.fixture
def small_deliveries(tmp_path):
    rows = [
        record("a"),
        record("a"),
        non_performing_record("b", status="PAUSED", spend=60.0),
    ]
    rows += [
        non_performing_record("c", status="paused", spend=90.0),
        non_performing_record("d", date=None),
    ]
    rows += [record("e", date=day(2), spend=0.004), record("f", spend=math.nan)]
    return write_deliveries(
        tmp_path, ad_days=rows, ad_pull=[record("d", date=None, spend=0.0)]
    )


def test_sql_waste_share_matches_null_dates_and_case_sensitive_status(
    spark, small_deliveries
):
    assert_result_rows_equal(
        plans.catalog_daily_waste_share(spark, small_deliveries),
        [
            (day(1), 250.0, 2, 150.0, 60.0, 0.6),
            (day(2), 0.0, 0, 0.0, 0.0, None),
            (None, 100.0, 1, 100.0, 0.0, 1.0),
        ],
    )


def test_control_totals_exclude_non_finite_values(spark, small_deliveries):
    assert_result_rows_equal(
        plans.full_refresh(spark, small_deliveries),
        [
            ("bronze_ads", 8, 450.0, 80_000),
            ("silver_ads", 4, 250.0, 40_000),
            ("gold_campaign_summary", 1, 250.0, 40_000),
            ("gold_non_performing_ads", 2, 150.0, 20_000),
            ("gold_daily_trend", 2, 250.0, 40_000),
            ("gold_kpi_summary", 1, 250.0, 40_000),
        ],
    )


def test_refresh_preserves_tables_on_failure_and_updates_them_on_restart(
    spark, small_deliveries
):
    assert_result_rows_equal(
        plans.refresh_restart(spark, small_deliveries),
        [
            ("bronze_ads", 8, 8, False),
            ("silver_ads", 5, 4, True),
            ("gold_campaign_summary", 1, 1, True),
            ("gold_non_performing_ads", 3, 2, True),
            ("gold_daily_trend", 3, 2, True),
            ("gold_kpi_summary", 1, 1, True),
        ],
    )


def test_kpis_are_volume_weighted_and_frequency_excludes_rows_without_reach(spark):
    rows = [
        record("a", video_views=500),
        record("b", ad_set_id=None, impressions=40_000, reach=0),
    ]
    rows += [record("c", campaign_id=None, clicks=-5, conversions=0, reach=None)]
    assert_result_rows_equal(
        campaigns.compute_weighted_kpis(silver_frame(spark, rows)),
        [
            ("c1", 2, 1, 200.0, 0.8, 0.5, 4.0, 5.0, 10.0, 1.0, 1.25),
            (None, 1, 1, 100.0, -0.05, None, 10.0, 0.0, None, 0.0, None),
        ],
    )


def test_rollup_distinguishes_null_ids_from_subtotals_and_counts_distinct_ads(spark):
    rows = [record(), non_performing_record(date=day(2), ad_set_id=None, spend=60.005)]
    performing = (100.0, 10_000, 200, 10, 0.0)
    non_performing = (60.01, 10_000, 1, 0, 60.01)
    totals = (160.01, 20_000, 201, 10, 60.01)
    assert_result_rows_equal(
        campaigns.hierarchy_rollup(silver_frame(spark, rows)),
        [
            ("total", None, None, None, 1, *totals),
            ("campaign", "c1", None, None, 1, *totals),
            ("ad_set", "c1", "s1", None, 1, *performing),
            ("ad_set", "c1", None, None, 1, *non_performing),
            ("ad", "c1", "s1", "a", 1, *performing),
            ("ad", "c1", None, "a", 1, *non_performing),
        ],
    )


def test_cube_distinguishes_nulls_and_empty_strings_from_totals(spark):
    rows = [record("a", ad_name=None), non_performing_record("b", ad_name="")]
    levels = {0: ("PURCHASES", "gardeners"), 2: ("PURCHASES", None)}
    levels |= {4: (None, "gardeners"), 6: (None, None)}
    expected = [
        row
        for grouping_id, labels in levels.items()
        for row in (
            (grouping_id, *labels, None, 1, 100.0, 10, 0.0, 2.0),
            (grouping_id, *labels, "", 1, 100.0, 0, 100.0, 0.01),
            (grouping_id + 1, *labels, None, 2, 200.0, 10, 100.0, 1.005),
        )
    ]
    assert_result_rows_equal(
        campaigns.segment_cube(silver_frame(spark, rows)), expected
    )


def test_monthly_spend_change_compares_only_consecutive_months(spark):
    rows = [
        record(date=day(0), spend=0.004),
        non_performing_record(date=day(31), spend=80.0),
    ]
    rows += [record(date=day(32)), record(date=day(91)), record(date=None)]
    assert_result_rows_equal(
        campaigns.monthly_spend_change(silver_frame(spark, rows)),
        [
            ("c1", day(-30), 0.0, 10, 0.0, None, None, None),
            ("c1", day(1), 80.0, 0, 80.0, 0.0, 0.0, None),
            ("c1", day(32), 100.0, 10, 0.0, 80.0, 80.0, 25.0),
            ("c1", day(91), 100.0, 10, 0.0, None, None, None),
        ],
    )


def test_rolling_kpis_cover_seven_calendar_days_and_fill_missing_dates(spark):
    rows = [non_performing_record(spend=60.0), record(date=day(9))]
    assert_result_rows_equal(
        campaigns.compute_rolling_kpis(silver_frame(spark, rows)),
        [
            ("c1", day(1), 60.0, 60.0, 0, 0.01, 60.0, 60.0),
            *(("c1", day(n), 0.0, 60.0, 0, 0.01, 60.0, 60.0) for n in range(2, 8)),
            ("c1", day(8), 0.0, 0.0, 0, None, 60.0, 60.0),
            ("c1", day(9), 100.0, 100.0, 10, 2.0, 160.0, 60.0),
        ],
    )


def test_ad_can_be_non_performing_over_its_lifetime_without_flagged_days(spark):
    rows = [
        non_performing_record(date=None, spend=20.0),
        non_performing_record(spend=20.0),
    ]
    rows += [
        non_performing_record(
            date=day(3), spend=10.01, campaign_id=None, status="PAUSED"
        )
    ]
    rows += [non_performing_record("at the limit", date=None, spend=50.0)]
    assert_result_rows_equal(
        ads.summarize_ad_lifetimes(silver_frame(spark, rows)),
        [
            (
                "a",
                None,
                "PAUSED",
                day(1),
                day(3),
                3,
                0,
                50.01,
                30_000,
                3,
                0,
                0.0,
                0.01,
                True,
            ),
            (
                "at the limit",
                "c1",
                "ACTIVE",
                None,
                None,
                1,
                0,
                50.0,
                10**4,
                1,
                0,
                0.0,
                0.01,
                False,
            ),
        ],
    )


def test_fatigue_is_not_flagged_at_exactly_seventy_percent_of_early_ctr(spark):
    def make_ad_history(ad_id, late_clicks, days=14):
        clicks = [100] * 7 + [late_clicks] * (days - 7)
        return [
            record(ad_id, date=day(n), clicks=count) for n, count in enumerate(clicks)
        ]

    rows = (
        make_ad_history("at", 70)
        + make_ad_history("below", 69)
        + make_ad_history("flat", 100)
        + make_ad_history("young", 1, days=13)
    )
    # A unit step at the midpoint of a 14-day series has a regression slope of 24.5 / 227.5.
    assert_result_rows_equal(
        ads.detect_creative_fatigue(silver_frame(spark, rows)),
        [
            ("at", 14, 1.0, 0.7, -0.30 * 24.5 / 227.5, False),
            ("below", 14, 1.0, 0.69, -0.31 * 24.5 / 227.5, True),
            ("flat", 14, 1.0, 1.0, 0.0, False),
        ],
    )


def test_ctr_z_scores_are_opposite_for_two_ads_and_null_without_peers_or_clicks(spark):
    clicks = {"a": ("s1", 60), "b": ("s1", 40), "c": ("s1", 101), "d": ("s2", 5)}
    clicks |= {"e": ("s3", 0), "f": ("s3", 0), "g": (None, 5)}
    rows = [
        record(ad, ad_set_id=s, impressions=100, clicks=n)
        for ad, (s, n) in clicks.items()
    ]
    assert_result_rows_equal(
        ads.run_ctr_z_test(silver_frame(spark, rows)),
        [
            ("s1", "a", 100, 60, 100, 40, math.sqrt(8), "better"),
            ("s1", "b", 100, 40, 100, 60, -math.sqrt(8), "worse"),
            ("s2", "d", 100, 5, 0, 0, None, "unclear"),
            *(("s3", ad, 100, 0, 100, 0, None, "unclear") for ad in "ef"),
        ],
    )


def test_cost_per_conversion_ties_after_rounding_and_nulls_rank_last(spark):
    metrics = {
        "a": (2.01, 2),
        "b": (1.01, 1),
        "c": (9.0, 1),
        "d": (5.0, 0),
        "e": (6.0, -1),
    }
    rows = [
        record(ad, spend=spend, conversions=n) for ad, (spend, n) in metrics.items()
    ]
    assert_result_rows_equal(
        ads.rank_by_cost_per_conversion(
            silver_frame(spark, [*rows, record("alone", objective=None)])
        ),
        [
            ("PURCHASES", "a", 2.01, 2, 1.01, 1, 0.0),
            ("PURCHASES", "b", 1.01, 1, 1.01, 1, 0.0),
            ("PURCHASES", "c", 9.0, 1, 9.0, 3, 0.5),
            ("PURCHASES", "d", 5.0, 0, None, 4, 0.75),
            ("PURCHASES", "e", 6.0, -1, None, 4, 0.75),
            (None, "alone", 100.0, 10, 10.0, 1, 0.0),
        ],
    )


def test_waste_estimate_gap_can_be_positive_or_negative(spark):
    rows = [
        non_performing_record("a", spend=60.0),
        record("b"),
        record("c"),
        record("d", campaign_id="fine"),
    ]
    rows += [
        non_performing_record("e", campaign_id=None),
        record("f", campaign_id=None, spend=0.01),
    ]
    assert_result_rows_equal(
        waste.estimate_gap(silver_frame(spark, rows)),
        [
            ("c1", "Spring", "PURCHASES", 260.0, 86.67, 60.0, 26.67),
            (None, "Spring", "PURCHASES", 100.01, 50.01, 100.0, -49.99),
            ("fine", "Spring", "PURCHASES", 100.0, 0.0, 0.0, 0.0),
        ],
    )


def test_top_wasteful_ads_returns_ten_per_campaign_with_share_of_total_waste(spark):
    rows = [non_performing_record(ad) for ad in "kjihgfedcbZ"] + [
        non_performing_record("k", date=day(2), spend=150.0)
    ]
    rows += [
        non_performing_record("k", date=day(3), campaign_id=None),
        record("y", campaign_id="fine"),
    ]
    assert_result_rows_equal(
        waste.get_top_wasteful_ads(silver_frame(spark, rows)),
        [
            ("c1", "k", 1, 250.0, 2, 0.2),
            *(
                ("c1", ad, rank, 100.0, 1, 0.08)
                for rank, ad in enumerate("Zbcdefghi", 2)
            ),
            (None, "k", 1, 100.0, 1, 1.0),
        ],
    )


def test_waste_pareto_cuts_off_at_exactly_eighty_percent(spark):
    spends = {"a": 600.3, "b": 200.1, "d": 100.05, "c": 100.05}
    assert_result_rows_equal(
        waste.compute_waste_pareto(
            silver_frame(
                spark, [non_performing_record(ad, spend=s) for ad, s in spends.items()]
            )
        ),
        [
            ("a", 1, 600.3, 600.3, 0.6, True),
            ("b", 2, 200.1, 800.4, 0.8, True),
            ("c", 3, 100.05, 900.45, 0.9, False),
            ("d", 4, 100.05, 1000.5, 1.0, False),
        ],
    )


def test_sweep_ctr_and_spend_thresholds_are_exclusive(spark):
    rows = [
        non_performing_record(clicks=50, spend=200.0),
        non_performing_record(date=day(2), clicks=99, spend=25.0),
    ]
    actual = {
        row[:2]: row[2:]
        for row in waste.sweep_thresholds(silver_frame(spark, rows)).collect()
    }
    assert len(actual) == 20
    assert actual[0.5, 10] == actual[1.0, 200] == (0, 0, 0.0)
    assert actual[0.75, 10] == actual[0.75, 100] == actual[1.0, 25] == (1, 1, 200.0)
    assert actual[1.0, 10] == (2, 1, 225.0)


def test_attribute_history_spans_date_gaps_and_starts_new_period_when_values_revert(
    spark,
):
    statuses = {1: "ACTIVE", 4: "ACTIVE", 5: None, 6: None, 9: "ACTIVE"}
    rows = [
        record(date=day(n), status=status, spend=0.0) for n, status in statuses.items()
    ]
    assert_result_rows_equal(
        history.build_attribute_history(
            bronze_frame(spark, [*rows, record(date=None)])
        ),
        [
            ("a", day(1), day(5), "c1", "s1", "still", "ACTIVE", 2),
            ("a", day(5), day(9), "c1", "s1", "still", None, 2),
            ("a", day(9), None, "c1", "s1", "still", "ACTIVE", 1),
        ],
    )


def test_kpi_history_includes_records_through_last_microsecond_of_each_load_date(spark):
    end_of_day = later(12) - timedelta(microseconds=1)
    rows = [record("a"), non_performing_record("b", spend=60.0, ingested_at=end_of_day)]
    rows += [record("b", spend=70.0, ingested_at=later(12))]
    rows += [record(ad, spend=0.0, ingested_at=later(72)) for ad in "ab"]
    assert_result_rows_equal(
        history.build_kpi_history(bronze_frame(spark, rows)),
        [
            (day(2), 2, 1, 160.0, 10, 60.0),
            (day(3), 2, 0, 170.0, 20, 0.0),
            (day(5), 0, 0, 0.0, 0, 0.0),
        ],
    )


def test_column_profile_normalizes_zeros_and_nans_and_measures_length_in_code_points(
    spark,
):
    spends = [0.0, -0.0, math.nan, math.nan, math.inf, -2.5, None]
    names = ["", "a", "A", "\U0001f331\U0001f331", None, None, "a"]
    rows = [
        record(spend=s, ad_name=n, status=None, reach=None)
        for s, n in zip(spends, names)
    ]
    actual = {
        row[0]: row[1:]
        for row in profile.column_profile(bronze_frame(spark, rows)).collect()
    }
    assert len(actual) == 16
    assert actual["spend"] == (1, 4, None, -2.5, 0.0, 4)
    assert actual["ad_name"] == (2, 4, 2, None, None, None)
    assert actual["status"] == (7, 0, None, None, None, None)
    assert actual["reach"] == (7, 0, None, None, None, 0)
    assert actual["ingested_at"] == (0, 1, None, None, None, None)


def test_row_is_counted_under_every_violated_funnel_rule(spark):
    rows = [
        record(date=day(n), clicks=-1, conversions=None, reach=10_001) for n in (1, 2)
    ]
    rows += [
        record(
            "equal", clicks=10_000, conversions=10_000, reach=10_000, video_views=10_000
        )
    ]
    rows += [record("b", clicks=10_001, video_views=10_001, spend=0.125)]
    assert_result_rows_equal(
        consistency.funnel_violations(silver_frame(spark, rows)),
        [
            ("c1", "negative_counter", 2, 1, 200.0, 0.5),
            ("c1", "conversions_above_clicks", 2, 1, 200.0, 0.5),
            ("c1", "reach_above_impressions", 2, 1, 200.0, 0.5),
            ("c1", "clicks_above_impressions", 1, 1, 0.13, 0.25),
            ("c1", "video_views_above_impressions", 1, 1, 0.13, 0.25),
        ],
    )


def test_hierarchy_conflicts_ignore_nulls_and_break_ties_by_lowest_value(spark):
    names = ["b", "b", "B", "B", "", None]
    rows = [record(date=day(n), campaign_name=name) for n, name in enumerate(names)]
    rows += [record(date=None, ad_set_id="s2", campaign_id=None, campaign_name="other")]
    assert_result_rows_equal(
        consistency.hierarchy_conflicts(bronze_frame(spark, rows)),
        [("campaign_name", "c1", 3, "B", 2, 3), ("ad_set_id", "a", 2, "s1", 6, 1)],
    )


def test_restatements_use_deduplicated_first_report_as_baseline(spark):
    rows = [record("twin", spend=5.0), record("twin"), record("undated", date=None)]
    rows += [
        non_performing_record("cleared", spend=60.0),
        non_performing_record("cleared", spend=10.0),
    ]
    rows += [record("raised", spend=math.nan, conversions=None)]
    rows += [
        record("cleared", ingested_at=later(48)),
        non_performing_record("raised", ingested_at=later(48)),
    ]
    assert_result_rows_equal(
        timeliness.restatement_by_lag(bronze_frame(spark, rows)),
        [(1, 1, 0, 0.0, 0, 0, 0), (3, 2, 2, 140.0, 10, 1, 1)],
    )


def test_audit_sample_is_reproducible(spark):
    dates = [None, *map(day, range(1, 8))]
    sampled_dates = sorted(
        dates, key=lambda d: hashlib.md5(f"42|a|{d or ''}".encode()).hexdigest()
    )[:5]
    rows = [*(record(date=d) for d in dates), non_performing_record("b")]
    assert_result_rows_equal(
        audit.audit_sample(silver_frame(spark, rows)),
        [
            *(("a", d, "c1", False, 100.0, 2.0, 10, 1.6) for d in sampled_dates),
            ("b", day(1), "c1", True, 100.0, 0.01, 0, 1.0),
        ],
    )


def test_creative_lift_is_independent_of_campaign_baseline_ctr(spark):
    clicks = {
        ("c1", "video"): 300,
        ("c1", "still"): 100,
        ("c2", "video"): 30,
        ("c2", "still"): 10,
    }
    clicks |= {
        ("c3", "unclicked"): 0,
        (None, "video"): 900,
        ("c1", "implausible"): 10_001,
    }
    rows = [
        record(f"{c} {n}", campaign_id=c, ad_name=n, clicks=k)
        for (c, n), k in clicks.items()
    ]
    assert_result_rows_equal(
        fit_creative_lifts(silver_frame(spark, rows)),
        [
            ("video", 2, 20_000, 330, 1.5),
            ("still", 2, 20_000, 110, 0.5),
            ("unclicked", 1, 10_000, 0, 0.0),
        ],
    )


def test_spend_elasticity_uses_only_within_ad_variation(spark):
    points = [("a", 1.0, 1_000), ("a", 4.0, 2_000), ("b", 100.0, 10), ("b", 900.0, 30)]
    points.append(("c", 7.0, 9))
    rows = [
        record(ad, date=day(n), spend=s, impressions=i)
        for n, (ad, s, i) in enumerate(points)
    ]
    rows += [
        record("steady", date=day(n), campaign_id=None, impressions=n) for n in (1, 2)
    ]
    result_df = estimate_spend_elasticity(silver_frame(spark, rows))
    assert_result_rows_equal(result_df, [("c1", 5, 3, 0.5), (None, 2, 1, None)])


def test_budget_pacing_on_course_range_includes_90_and_110_percent(spark):
    spends = {
        "high": 110.0,
        "ahead": 110.01,
        "low": 90.0,
        "behind": 89.99,
        "over": 2800.01,
    }
    rows = [
        record(name, campaign_id=name, date=day(32), spend=s)
        for name, s in spends.items()
    ]
    rows += [record("free", campaign_id="free", date=day(33)), record(campaign_id=None)]
    budgets = [(name, month, 1400.0) for name in spends for month in (day(32), day(59))]
    budgets += [
        ("cut", day(32), 5.0),
        ("cut", day(32), -5.0),
        ("high", day(32), math.nan),
    ]
    budgets += [("later", day(60), 9.0), (None, day(32), 9.0), ("low", None, 9.0)]
    result_df = pacing.compute_budget_pacing(
        silver_frame(spark, rows), budgets_frame(spark, budgets), day(33)
    )
    by_campaign_day = {row[:2]: row[2:] for row in result_df.collect()}
    assert len(by_campaign_day) == 14
    statuses = [by_campaign_day[name, day(32)][-1] for name in (*spends, "cut")]
    assert statuses == [
        "on_course",
        "ahead",
        "on_course",
        "behind",
        "overspent",
        "unbudgeted",
    ]
    assert by_campaign_day["high", day(33)] == (2800.0, 110.0, 200.0, 1540.0, "behind")
    assert by_campaign_day["free", day(32)] == (None, 0.0, None, 0.0, "unbudgeted")


def test_settled_totals_are_projected_from_historical_growth_factors(spark):
    def make_lagged_record(ad_id, day_number, lag_days, **metrics):
        ingested_at = later(24 * (day_number + lag_days - 2))
        return record(ad_id, date=day(day_number), ingested_at=ingested_at, **metrics)

    rows = [
        make_lagged_record("a", 1, 0),
        make_lagged_record("a", 1, 2, spend=150.0),
        make_lagged_record("a", 1, 3, spend=135.0),
    ]
    rows += [
        make_lagged_record("a", 2, 1),
        make_lagged_record("a", 2, 1),
        make_lagged_record("a", 2, 9, spend=999.0),
    ]
    rows += [
        make_lagged_record("a", 3, 1, spend=60.0, clicks=1, conversions=0),
        make_lagged_record("a", 4, 0),
    ]
    result_df = project_settled_totals(bronze_frame(spark, rows), as_of=day(4))
    # The spend growth factor is 250 / 200 from age 1 to 2, and 135 / 150 from age 2 to 3.
    assert_result_rows_equal(
        result_df.filter("metric = 'spend' OR age_days = 1"),
        [
            (day(1), "spend", 3, 135.0, 1.0, 135.0),
            (day(2), "spend", 2, 100.0, 0.9, 90.0),
            (day(3), "spend", 1, 60.0, 1.125, 67.5),
            (day(3), "conversions", 1, 0.0, 1.0, 0.0),
            (day(3), "wasted_spend", 1, 60.0, 1.0, 60.0),
        ],
    )
