"""Test the analytics functions against hand-calculated results."""

import pytest

from spendlens.analytics import (
    ads,
    budget,
    campaigns,
    cohorts,
    cost_changes,
    queries,
    waste,
)
from spendlens.models.change_points import detect_ctr_change_points
from spendlens.models.survival import estimate_first_flag_survival
from tests.support import (
    assert_same_rows,
    day,
    record,
    silver_frame,
    values,
    non_performing_record,
)

MONDAY = 6


def test_renamed_campaign_has_one_row_with_its_most_common_name(spark):
    rows = [
        record("a"),
        non_performing_record("b"),
        record("c", campaign_name="Autumn", spend=40.0),
    ]
    rows += [record(name, campaign_id=None, campaign_name=name) for name in ("x", "y")]
    summary_df = campaigns.summarize_by_campaign_id(silver_frame(spark, rows))
    assert_same_rows(
        values(
            summary_df,
            "campaign_name",
            "total_spend",
            "wasted_spend_estimate",
            "merged_groups",
        ),
        [("Spring", 240.0, 80.0, 2), (None, 200.0, 0.0, 2)],
    )


def test_cost_change_is_attributed_to_the_changed_factor(spark):
    overrides_by_week = {
        0: {},
        1: {"spend": 150.0},
        2: {"spend": 150.0, "conversions": 5},
        4: {},
    }
    rows = [
        record(date=day(MONDAY + 7 * week), **overrides)
        for week, overrides in overrides_by_week.items()
    ]
    effects_df = cost_changes.decompose_cost_changes(silver_frame(spark, rows))
    assert_same_rows(
        values(effects_df, "week_start", *cost_changes.EFFECTS),
        [(day(MONDAY + 7), 5.0, 0.0, 0.0), (day(MONDAY + 14), 0.0, 0.0, 15.0)],
        tolerance=1e-12,
    )


def test_effects_sum_to_total_cost_change(spark, typical_data):
    weeks = queries.cost_change_causes(spark, typical_data).collect()
    assert weeks
    for week in weeks:
        change = week.cost_per_conversion - week.previous_cost_per_conversion
        assert sum(week[name] for name in cost_changes.EFFECTS) == pytest.approx(
            change, abs=1e-8
        )


def test_cohorts_measure_age_from_ad_launch_and_separate_preexisting_ads(spark):
    days_by_ad = {
        "early": [MONDAY, MONDAY + 7],
        "late": [MONDAY + 6, MONDAY + 12],
        "old": [1],
    }
    rows = [record(ad, date=day(d)) for ad, days in days_by_ad.items() for d in days]
    cohorts_df = cohorts.launch_cohorts(
        silver_frame(spark, [*rows, record("undated", date=None)])
    )
    expected_launched = [
        (day(MONDAY), 0, 2, 1.0, 300.0),
        (day(MONDAY), 1, 1, 0.5, 100.0),
    ]
    assert_same_rows(
        values(
            cohorts_df,
            "launch_week",
            "age_weeks",
            "running_ads",
            "running_share",
            "spend",
        ),
        [*expected_launched, (None, 0, 1, 1.0, 100.0)],
    )
    assert values(cohorts_df.filter("already_running"), "launch_week") == [(None,)]


def test_censored_ads_leave_the_risk_set(spark):
    rows = [record(ad) for ad in ("stopped", "flagged later", "clean")]
    rows += [non_performing_record("flagged at once"), record("clean", date=day(9))]
    rows += [non_performing_record("flagged later", date=day(d)) for d in (4, 5)]
    rows += [non_performing_record("of unknown age", date=day(0))]
    expected_launched = [
        (False, 0, 4, 1, 0.75),
        (False, 3, 2, 1, 0.375),
        (False, 8, 1, 0, 0.375),
    ]
    assert_same_rows(
        estimate_first_flag_survival(silver_frame(spark, rows))
        .drop("objective")
        .collect(),
        [*expected_launched, (True, 0, 1, 1, 0.0)],
    )


def test_budget_above_cap_is_reallocated_to_other_ads(spark):
    rows = [
        non_performing_record("waster", spend=90.0),
        record("capped", spend=20.0, conversions=6),
        record("large", spend=1000.0, conversions=3),
        record("small", spend=1000.0, conversions=1),
    ]
    assert_same_rows(
        values(
            budget.reallocate_budget(silver_frame(spark, rows)), "ad_id", "extra_spend"
        ),
        [("waster", 0.0), ("capped", 10.0), ("large", 60.0), ("small", 20.0)],
    )


def test_missing_day_ends_streak_and_delays_pause(spark):
    rows = [non_performing_record(date=day(d)) for d in (1, 2, 4, 5, 6, 8)] + [
        record(date=day(7), spend=30.0)
    ]
    silver_df = silver_frame(spark, rows)
    assert_same_rows(
        values(
            waste.find_flagged_streaks(silver_df),
            "start_date",
            "streak_days",
            "is_open",
        ),
        [(day(1), 2, False), (day(4), 3, False), (day(8), 1, True)],
    )
    assert values(waste.simulate_pause_rule(silver_df), "*") == [
        ("a", day(6), 2, 130.0, 100.0, 10)
    ]


def test_higher_pause_threshold_reduces_savings(spark):
    rows = [non_performing_record(date=day(d)) for d in (1, 3, 4, 6)] + [
        record(date=day(2), spend=30.0)
    ]
    assert_same_rows(
        waste.pause_rule_sweep(silver_frame(spark, rows), most_days=3).collect(),
        [(1, 1, 330.0, 300.0, 10), (2, 1, 100.0, 100.0, 0), (3, 0, 0.0, 0.0, 0)],
    )


def test_detects_ctr_step_change_and_ignores_noise(spark):
    clicks = {
        "step": [200] * 7 + [50] * 5,
        "noisy": [200, 50] * 6,
        "constant": [200] * 12,
        "too young": [200] * 5 + [50] * 4,
    }
    rows = [
        record(ad, date=day(d), clicks=n)
        for ad in clicks
        for d, n in enumerate(clicks[ad], 1)
    ]
    change_points_df = detect_ctr_change_points(silver_frame(spark, rows))
    assert values(change_points_df, "*") == [("step", day(8), 2.0, 0.5, 1.0)]


def test_spend_of_exactly_three_times_median_is_not_a_spike(spark):
    last_day_spend = {"on the limit": 2.1, "above it": 2.11}
    rows = [
        record(ad, date=day(d), spend=0.7) for ad in last_day_spend for d in range(1, 8)
    ]
    rows += [
        record(ad, date=day(8), spend=spend) for ad, spend in last_day_spend.items()
    ]
    assert values(ads.spend_spikes(silver_frame(spark, rows)), "ad_id") == [
        ("above it",)
    ]
