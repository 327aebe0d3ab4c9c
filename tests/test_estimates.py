"""Verify that approximate results stay within their error bounds of the exact values."""

import math
from datetime import timedelta

import numpy as np
import pytest

from spendlens.analytics import estimates, queries
from spendlens.equivalent_sql import load_equivalent_sql
from spendlens.schema import FLAG, KPIS
from spendlens.sources import deliveries
from tests.support import bronze_frame, connect_duckdb, record, silver_records

DATA_FIXTURES = ["typical_data", "awkward_data", "empty_data"]


def group_by_objective(data_dir):
    groups = {}
    for row in silver_records(data_dir):
        groups.setdefault(row["objective"], []).append(row)
    return groups


@pytest.mark.parametrize("data", ["large_data", "awkward_data", "empty_data"])
def test_approx_active_ads_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    daily_rows = {}
    for row in silver_records(data_dir, "objective", "date", "ad_id", FLAG):
        if row["date"]:
            daily_rows.setdefault((row["objective"], row["date"]), []).append(row)
    results = queries.approx_active_ads(spark, data_dir).collect()
    row_counts = {
        (result.objective, result.date): result.row_count for result in results
    }
    assert row_counts == {key: len(rows) for key, rows in daily_rows.items()}
    for result in results:
        for column, window_days in (
            ("ads_7d", 7),
            ("ads_28d", 28),
            ("flagged_ads_28d", 28),
        ):
            dates = [result.date - timedelta(offset) for offset in range(window_days)]
            rows = [
                row for d in dates for row in daily_rows.get((result.objective, d), [])
            ]
            exact = len(
                {row["ad_id"] for row in rows if row[FLAG] or "flagged" not in column}
            )
            assert abs(result[column] - exact) <= (max(0.05 * exact, 2) if exact else 0)


@pytest.mark.parametrize("data", DATA_FIXTURES)
def test_approx_quantiles_are_observed_values_within_rank_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    groups = {
        (objective, kpi): np.array(non_null_values)
        for objective, rows in group_by_objective(data_dir).items()
        for kpi in KPIS
        if (non_null_values := [row[kpi] for row in rows if row[kpi] is not None])
    }
    results = queries.approx_kpi_quantiles(spark, data_dir).collect()
    assert {(r.objective, r.kpi): r.value_count for r in results} == {
        key: len(group) for key, group in groups.items()
    }
    for result in results:
        group = groups[result.objective, result.kpi]
        assert result.p10 <= result.p50 <= result.p90 <= result.p99
        for name, probability in estimates.QUANTILES.items():
            assert result[name] in group
            assert (group <= result[name]).sum() >= (probability - 0.002) * len(
                group
            ) - 1
            assert (group < result[name]).sum() <= (probability + 0.002) * len(
                group
            ) + 1


@pytest.mark.parametrize("data", DATA_FIXTURES)
def test_sampled_totals_are_within_six_standard_errors(spark, request, data):
    data_dir = request.getfixturevalue(data)
    with connect_duckdb(data_dir) as connection:
        ads = connection.sql(
            f"""SELECT sum(spend) AS total_spend, sum(exact_waste)::DOUBLE AS total_wasted_spend,
                       count(*) AS total_ads, count(*) FILTER ({FLAG}) AS total_non_performing_ads
                FROM ({load_equivalent_sql("landed_silver")}) GROUP BY ad_id"""
        ).df()
    results = queries.sampled_kpi_estimate(spark, data_dir).collect()
    assert [row.metric for row in results] == list(ads.columns)
    for metric, estimate, _ in results:
        assert abs(estimate - ads[metric].sum()) <= 18 * math.sqrt(
            (ads[metric] ** 2).sum()
        )


def test_sampling_selects_ten_percent_of_ads_with_all_versions(spark):
    rows = [record(f"ad {n}", spend=spend) for n in range(4000) for spend in (2.0, 3.0)]
    totals_df = estimates.estimate_totals_from_sample(bronze_frame(spark, rows))
    totals = {row.metric: row for row in totals_df.collect()}
    sample_size = totals["total_ads"].estimate / 10
    assert sample_size == pytest.approx(400, abs=60)
    assert totals["total_spend"].estimate == 10 * 3 * sample_size
    assert totals["total_spend"].standard_error == pytest.approx(
        math.sqrt(90 * 9 * sample_size)
    )
    assert tuple(totals["total_wasted_spend"])[1:] == (0.0, 0.0)


def test_sample_depends_on_seed_but_not_partitioning(spark, typical_data):
    landed_df = deliveries.landed(spark, typical_data)
    baseline = estimates.estimate_totals_from_sample(landed_df).collect()
    assert (
        estimates.estimate_totals_from_sample(landed_df.repartition(5)).collect()
        == baseline
    )
    assert (
        estimates.estimate_totals_from_sample(landed_df, seed=1).collect() != baseline
    )
