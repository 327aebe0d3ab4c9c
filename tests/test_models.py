"""Tests for the models: holdout accuracy, data leakage, determinism and edge cases."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spendlens.models import beta_binomial, queries, smoothing
from spendlens.models.conversions import expected_conversions
from spendlens.models.flag_risk import predict_flag_risk
from spendlens.models.forecast import forecast_spend
from spendlens.models.queries import FIRST_TEST_DAY, LAST_KNOWN_DAY
from spendlens.models.recommendations import recommend_creatives
from spendlens.models.segments import FEATURES, ad_segments
from spendlens.models.smoothing import smooth_conversion_rates
from spendlens.operators.cleaning import build_silver
from spendlens.schema import AD_DAY_KEY, FLAG
from spendlens.sources import deliveries
from tests.support import (
    assert_same_rows,
    bronze_frame,
    day,
    record,
    silver_frame,
    silver_records,
    values,
    non_performing_record,
)

WITHOUT_SQL = [
    queries.ad_segments,
    queries.flag_risk_model,
    queries.conversion_model,
    queries.campaign_spend_forecast,
    queries.smoothed_conversion_rates,
    queries.creative_recommendations,
]


@pytest.fixture(scope="module")
def awkward_silver(spark, awkward_data):
    return build_silver(deliveries.landed(spark, awkward_data)).checkpoint()


def replace_metrics_from_day(silver_df, start_date, **overrides):
    """Override the given metrics on or after `start_date` and repartition the result."""
    in_range = F.col("date") >= start_date
    updates = {
        name: F.when(in_range, v).otherwise(F.col(name))
        for name, v in overrides.items()
    }
    return silver_df.withColumns(updates).repartition(5)


@pytest.mark.parametrize("query", WITHOUT_SQL, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows(spark, empty_data, query):
    assert query(spark, empty_data).collect() == []


def assert_good_segments(segments, settled_share=0.97):
    points = segments[list(FEATURES)]
    points = (points / points.std(ddof=0)).loc[:, points.nunique() > 1]
    centroids = points.groupby(segments.segment).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(points)), segments.segment]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert segments.groupby("segment").log_spend.mean().round(9).is_monotonic_increasing
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= settled_share
    return (
        assigned_sq_distances.sum() / ((points - points.mean()) ** 2).to_numpy().sum()
    )


def test_segments_are_compact_and_features_match_reference(spark, typical_data):
    segments = (
        queries.ad_segments(spark, typical_data)
        .toPandas()
        .set_index("ad_id")
        .sort_index()
    )
    assert assert_good_segments(segments) <= 0.35
    ads = pd.DataFrame(silver_records(typical_data)).groupby("ad_id")
    click_rate = 100 * ads.clicks.sum().clip(lower=0) / ads.impressions.sum()
    expected = np.column_stack(
        [np.log(ads.spend.mean()), np.log1p(click_rate), ads[FLAG].mean()]
    )
    np.testing.assert_allclose(segments[list(FEATURES)], expected, atol=1e-12)


def test_segments_are_independent_of_partitioning(awkward_silver):
    segments_df = ad_segments(awkward_silver)
    assert_good_segments(segments_df.toPandas())
    assert_same_rows(
        ad_segments(awkward_silver.repartition(5)).collect(), segments_df.collect()
    )


def test_extreme_outlier_leaves_no_segment_empty(spark):
    spends = [10.0, 10.0, 10.01, 10.02, 10.03, 1e6]
    rows = [record(str(index), spend=spend) for index, spend in enumerate(spends)]
    segments_df = ad_segments(silver_frame(spark, rows))
    assert [row.segment for row in segments_df.orderBy("ad_id").collect()] == [
        0,
        0,
        1,
        2,
        3,
        4,
    ]


def test_zero_tolerance_assigns_every_ad_to_nearest_centroid(spark, typical_data):
    segments_df = ad_segments(deliveries.silver(spark, typical_data), tolerance=0)
    assert_good_segments(segments_df.toPandas(), settled_share=1)


def test_identical_ads_share_one_segment(spark):
    assert (
        values(ad_segments(silver_frame(spark, map(record, "abc"))), "segment")
        == [(0,)] * 3
    )


def test_flag_risk_on_held_out_days(spark, typical_data):
    labels = {
        (r["ad_id"], r["date"]): r[FLAG]
        for r in silver_records(typical_data)
        if r["date"]
    }
    examples = {
        (ad, d): flag
        for (ad, d), flag in labels.items()
        if (ad, d - timedelta(1)) in labels
    }
    base_rate = np.mean(
        [flag for (_, d), flag in examples.items() if d < FIRST_TEST_DAY]
    )
    predictions = queries.flag_risk_model(spark, typical_data).toPandas()
    assert dict(zip(zip(predictions.ad_id, predictions.date), predictions[FLAG])) == {
        key: flag for key, flag in examples.items() if key[1] >= FIRST_TEST_DAY
    }
    y_true = predictions[FLAG]
    n_pos = predictions[FLAG].sum()
    auc = (predictions.risk.rank()[y_true].mean() - (n_pos + 1) / 2) / (
        len(predictions) - n_pos
    )
    assert predictions.risk.between(0, 1).all()
    assert auc >= 0.90
    assert ((predictions.risk - y_true) ** 2).mean() <= 0.85 * (
        (base_rate - y_true) ** 2
    ).mean()


def test_flag_risk_has_no_leakage_from_prediction_date(awkward_silver):
    cutoff = FIRST_TEST_DAY + timedelta(3)
    modified_df = replace_metrics_from_day(
        awkward_silver,
        cutoff,
        spend=999.0,
        clicks=0,
        conversions=0,
        is_non_performing=True,
    )
    before, after = (
        values(
            predict_flag_risk(df, FIRST_TEST_DAY).where(F.col("date") <= cutoff),
            *AD_DAY_KEY,
            "risk",
        )
        for df in (awkward_silver, modified_df)
    )
    assert before and all(0 <= risk <= 1 for *_, risk in before)
    assert_same_rows(after, before)


def test_flag_risk_handles_single_class_and_perfect_separation(spark):
    negatives = [record("fine", date=day(n)) for n in range(1, 6)]
    positives = [non_performing_record("bad", date=day(n)) for n in range(1, 6)]
    assert values(
        predict_flag_risk(silver_frame(spark, negatives), day(5)), "risk"
    ) == [(0.2,)]
    risks = dict(
        values(
            predict_flag_risk(silver_frame(spark, negatives + positives), day(5)),
            "ad_id",
            "risk",
        )
    )
    assert 0 < risks["fine"] < 0.5 < risks["bad"] < 1


def test_expected_conversions_on_held_out_days(spark, typical_data):
    rows = pd.DataFrame(silver_records(typical_data)).dropna(subset="date")
    rows = rows[rows.clicks.between(1, rows.impressions) & (rows.conversions >= 0)]
    train = rows[rows.date < FIRST_TEST_DAY]
    holdout = rows[rows.date >= FIRST_TEST_DAY]
    predictions = queries.conversion_model(spark, typical_data).toPandas()
    columns = [*AD_DAY_KEY, "clicks", "conversions"]
    assert sorted(predictions[columns].values.tolist()) == sorted(
        holdout[columns].values.tolist()
    )
    pooled_baseline = predictions.clicks * train.conversions.sum() / train.clicks.sum()
    error = (predictions.expected_conversions - predictions.conversions).abs().sum()
    assert error <= 0.75 * (pooled_baseline - predictions.conversions).abs().sum()
    assert predictions.expected_conversions.sum() == pytest.approx(
        predictions.conversions.sum(), rel=0.2
    )


def test_expected_conversions_have_no_target_leakage(awkward_silver):
    at_most_one = F.least("conversions", F.lit(1))
    modified_df = replace_metrics_from_day(
        awkward_silver, FIRST_TEST_DAY, conversions=at_most_one
    )
    before, after = (
        values(
            expected_conversions(df, FIRST_TEST_DAY),
            *AD_DAY_KEY,
            "expected_conversions",
        )
        for df in (awkward_silver, modified_df)
    )
    assert before and all(0 <= prediction < math.inf for *_, prediction in before)
    assert_same_rows(after, before)


def test_cold_start_ad_falls_back_to_global_conversion_rate(spark):
    unseen_ad = record(
        "new", date=day(2), campaign_id=None, objective="OTHER", clicks=40
    )
    predictions_df = expected_conversions(
        silver_frame(spark, [record(), unseen_ad]), day(2)
    )
    assert values(predictions_df, "ad_id", "expected_conversions") == [("new", 2.0)]


@pytest.mark.parametrize("data", ["typical_data", "large_data"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = pd.DataFrame(
        silver_records(data_dir, "campaign_id", "date", "spend")
    ).dropna()
    spend = rows.groupby(["campaign_id", "date"]).spend.sum().to_dict()
    active_campaigns = {c for c, d in spend if 0 <= (LAST_KNOWN_DAY - d).days < 7}
    forecasts = queries.campaign_spend_forecast(spark, data_dir).collect()
    keys = [
        (c, LAST_KNOWN_DAY + timedelta(step))
        for c in active_campaigns
        for step in range(1, 8)
    ]
    actuals = [(*key, round(spend.get(key, 0.0), 2)) for key in keys]
    assert_same_rows([row[:3] for row in forecasts], actuals)
    error = sum(abs(row.forecast_spend - row.actual_spend) for row in forecasts)
    naive_error = sum(
        abs(spend.get((c, d - timedelta(7)), 0) - actual)
        for c, d, actual, _ in forecasts
    )
    assert error <= 0.95 * naive_error


def test_forecast_has_no_leakage_from_forecast_horizon(awkward_silver):
    history_df = awkward_silver.where(F.col("date") <= LAST_KNOWN_DAY).repartition(5)
    before, after = (
        values(
            forecast_spend(df, LAST_KNOWN_DAY), "campaign_id", "date", "forecast_spend"
        )
        for df in (awkward_silver, history_df)
    )
    assert before and all(0 <= forecast < math.inf for *_, forecast in before)
    assert_same_rows(after, before)


def test_forecast_with_short_history_assumes_active_ads_continue(spark):
    rows = [
        record("running", date=day(n), spend=s)
        for n, s in ((5, 10.0), (6, 900.0), (7, 12.0))
    ]
    forecast_df = forecast_spend(
        silver_frame(spark, [*rows, record("stopped", date=day(2))]), day(7)
    )
    expected = [(day(n), 12.0) for n in range(8, 15)]
    assert sorted(values(forecast_df, "date", "forecast_spend")) == expected


def test_forecast_maintains_campaign_spend_with_weekly_ad_turnover(spark):
    rows = [
        record(f"ad of week {n // 7}", date=day(n + 1), spend=20.0) for n in range(21)
    ]
    forecast_df = forecast_spend(silver_frame(spark, rows), day(21))
    assert values(forecast_df, "forecast_spend") == [(20.0,)] * 7


def mean_log_likelihood(ads, alphas, betas):
    """Return the mean beta-binomial log-likelihood, up to a constant, for each (alpha, beta)."""
    log_gamma = np.vectorize(math.lgamma)

    def term(counts, shifts):
        distinct, freqs = np.unique(counts, return_counts=True)
        return log_gamma(shifts[..., None] + distinct) @ freqs / len(
            counts
        ) - log_gamma(shifts)

    alphas = np.asarray(alphas)[:, None]
    betas = np.asarray(betas)[None, :]
    failures = ads.clicks - ads.conversions
    return (
        term(ads.conversions, alphas)
        + term(failures, betas)
        - term(ads.clicks, alphas + betas)
    )


def assert_best_prior(ads, alpha, beta):
    assert 0.01 <= min(alpha, beta) and max(alpha, beta) <= 10_000
    fitted_score = mean_log_likelihood(ads, [alpha], [beta]).item()
    global_grid = np.geomspace(0.01, 10_000, 31)
    local_scales = np.geomspace(0.7, 1 / 0.7, 21)
    for alphas, betas in (
        (global_grid, global_grid),
        (alpha * local_scales, beta * local_scales),
    ):
        grid_scores = mean_log_likelihood(
            ads, alphas.clip(0.01, 10_000), betas.clip(0.01, 10_000)
        )
        assert fitted_score >= grid_scores.max() - 0.001


@pytest.mark.parametrize("data", ["typical_data", "awkward_data"])
def test_grid_search_does_not_improve_on_fitted_prior(spark, request, data):
    rates = queries.smoothed_conversion_rates(
        spark, request.getfixturevalue(data)
    ).toPandas()
    prior_strength = rates.prior_alpha + rates.prior_beta
    expected = (
        100 * (rates.conversions + rates.prior_alpha) / (rates.clicks + prior_strength)
    )
    np.testing.assert_allclose(rates.smoothed_rate, expected)
    for _, ads in rates.groupby("objective", dropna=False):
        [(alpha, beta)] = set(zip(ads.prior_alpha, ads.prior_beta))
        assert_best_prior(ads, alpha, beta)


def test_prior_fit_handles_extreme_rates_and_large_counts(spark):
    rng = np.random.default_rng(3)
    clicks = rng.integers(10**6, 10**6 + 500, 200)
    objectives = {
        "never": [(50, 0), (9, 0)],
        "always": [(50, 50), (9, 9)],
        "all or nothing": [(50, 50), (50, 0)],
        "identical": [(100_000, 30_000)] * 3,
        "binned": list(zip(clicks, rng.binomial(clicks, rng.beta(300, 5000, 200)))),
    }
    rows = [
        record(
            f"{name} {n}", objective=name, impressions=10**7, clicks=c, conversions=k
        )
        for name, ads in objectives.items()
        for n, (c, k) in enumerate(ads)
    ]
    rates = smooth_conversion_rates(silver_frame(spark, rows)).toPandas()
    assert len(rates) == len(rows)
    for _, ads in rates.groupby("objective"):
        assert_best_prior(ads, ads.prior_alpha.iloc[0], ads.prior_beta.iloc[0])
    assert rates.prior_beta.max() == pytest.approx(beta_binomial.HIGHEST, rel=1e-3)


def test_exact_counts_refine_coarsely_binned_initial_estimate(spark, monkeypatch):
    monkeypatch.setattr(smoothing, "_BIN_BITS", 2)
    rng = np.random.default_rng(4)
    conversions = rng.binomial(600, rng.beta(6, 40, 80))
    rows = [
        record(str(n), clicks=600, conversions=k) for n, k in enumerate(conversions)
    ]
    ads = smooth_conversion_rates(silver_frame(spark, rows)).toPandas()
    assert_best_prior(ads, ads.prior_alpha.iloc[0], ads.prior_beta.iloc[0])


def creative(ad_set_id, audience, ad_name, clicks):
    labels = {"ad_set_id": ad_set_id, "ad_set_name": audience, "ad_name": ad_name}
    return record(f"{ad_set_id} {ad_name}", clicks=clicks, **labels)


def test_recommendations_match_audience_and_exclude_used_creatives(spark):
    clicks_by_audience = {
        "cooks": {"recipe": 600, "pans": 500, "lawn": 20},
        "gardeners": {"recipe": 20, "lawn": 900},
    }
    rows = [
        creative(f"{audience} {n}", audience, name, clicks)
        for audience, clicks_by_creative in clicks_by_audience.items()
        for n in range(6)
        for name, clicks in (clicks_by_creative | {"plain": 100}).items()
    ]
    rows += [
        creative("new cook", "cooks", "plain", 100),
        creative("new gardener", "gardeners", "plain", 100),
        creative("no audience", None, "plain", 100),
        creative("refunded cook", "cooks", "plain", 100),
        creative("refunded cook", "cooks", "recipe", 0) | {"spend": 0.0},
    ]
    bronze_df = bronze_frame(spark, rows)
    recommendations = recommend_creatives(
        build_silver(bronze_df), bronze_df, count=1
    ).collect()
    top_by_ad_set = {row.ad_set_id: (row.ad_name, row.basis) for row in recommendations}
    assert top_by_ad_set["new cook"][0] in {"recipe", "pans"}
    assert top_by_ad_set["new gardener"] == ("lawn", "audience")
    assert top_by_ad_set["refunded cook"] == ("pans", "audience")
    assert (
        top_by_ad_set["no audience"]
        == top_by_ad_set["gardeners 0"]
        == ("pans", "objective")
    )
    assert "cooks 0" not in top_by_ad_set


def test_top_recommendations_match_full_ranking(spark, awkward_data, awkward_silver):
    landed_df = deliveries.landed(spark, awkward_data)
    full_ranking = recommend_creatives(
        awkward_silver.repartition(5), landed_df, count=100
    ).collect()
    assert full_ranking
    used_creatives = set(values(landed_df, "ad_set_id", "ad_name"))
    assert not used_creatives & {(row.ad_set_id, row.ad_name) for row in full_ranking}
    assert_same_rows(
        recommend_creatives(awkward_silver, landed_df, count=1).collect(),
        [row for row in full_ranking if row.suggestion_rank == 1],
    )


def test_recommended_creatives_have_higher_ctr_lift_in_backtest(spark, large_data):
    rows = pd.DataFrame(
        silver_records(large_data, "ad_set_id", "ad_name", "impressions", "clicks")
    )
    totals = (
        rows[rows.clicks.between(0, rows.impressions)]
        .groupby(["ad_set_id", "ad_name"])
        .sum()
    )
    peer_totals = totals.groupby("ad_set_id").transform("sum") - totals
    lift = (
        totals.clicks
        / totals.impressions
        / (peer_totals.clicks / peer_totals.impressions)
    ).dropna()
    # Few recommended creatives are used later, so use two cutoff dates to get enough samples.
    evaluated_pairs = set()
    for cutoff in (day(30), day(55)):
        history_df = deliveries.landed(spark, large_data).where(F.col("date") < cutoff)
        recommendations_df = recommend_creatives(
            build_silver(history_df), history_df, count=10
        )
        recommended_lift = lift[
            lift.index.isin(values(recommendations_df, "ad_set_id", "ad_name"))
        ]
        assert recommended_lift.median() > 1.25 * lift.median()
        evaluated_pairs.update(recommended_lift.index)
    assert len(evaluated_pairs) >= 50
