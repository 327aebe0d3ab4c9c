"""Check that a synthetic record with an extreme spend value does not fail a job."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spendlens.queries import discover_queries
from tests.support import (
    day,
    export_lines,
    record,
    values,
    non_performing_record,
    write_deliveries,
)

QUERIES = discover_queries()
MONEY_AGGREGATION_QUERIES = (
    """ad_cost_ranking ad_segments budget_reallocation campaign_budget_pacing
campaign_rolling_kpis campaign_spend_forecast catalog_daily_waste_share hierarchy_rollup
kpi_history_by_load_day launch_cohorts monthly_spend_change pause_rule_sweep reports_incremental
restatement_by_lag sampled_kpi_estimate settled_totals_estimate waste_estimate_gap
waste_pareto""".split()
)


@pytest.fixture(scope="module")
def absurd_data(tmp_path_factory):
    normal_rows = [
        record(f"ad {ad}", date=day(n)) for ad in range(40) for n in range(72, 80)
    ]
    outlier_rows = [
        non_performing_record(f"ad {ad}", date=day(80), spend=10.0 ** (15 + ad))
        for ad in range(40)
    ]
    return write_deliveries(
        tmp_path_factory.mktemp("absurd"),
        ad_days=normal_rows + outlier_rows,
        ad_pull=outlier_rows[::2],
        ad_json_lines=export_lines(['{"ad_id":"a","spend":1e19,"impressions":1}']),
    )


def test_refresh_reports_extreme_spend(spark, absurd_data):
    report_df = QUERIES["refresh_from_exports"](spark, absurd_data)
    assert values(report_df, "total_spend", "avg_cpm", "wasted_spend_estimate") == [
        (1e19, 1e22, 1e19)
    ]


def test_every_extreme_spend_is_flagged_as_a_spike(spark, absurd_data):
    assert (
        values(QUERIES["spend_spikes"](spark, absurd_data), "baseline_median")
        == [(100.0,)] * 40
    )


def test_money_aggregation_queries_succeed_with_extreme_spend(spark, absurd_data):
    with ThreadPoolExecutor(4) as pool:
        assert all(
            pool.map(
                lambda name: QUERIES[name](spark, absurd_data).collect(),
                MONEY_AGGREGATION_QUERIES,
            )
        )
