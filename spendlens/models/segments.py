"""Segment ads with k-means clustering on spend, click-through rate and waste.

Centroids are initialized from a coarse histogram of all ads rather than from a sample. This makes
them independent of partitioning, and close enough to the solution that k-means on the full
dataset converges in very few iterations.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.exact import as_double, exact_sum
from spendlens.schema import FLAG
from spendlens.session import checkpoint

FEATURES = ("log_spend", "log_ctr", "flagged_share")

_HISTOGRAM_STEPS = 24
_SEEDING_TRIALS = 10
_SEEDING_STEPS = 30

Point = Sequence[float]


def build_ad_features(silver: DataFrame) -> DataFrame:
    """Return one row per ad with its `FEATURES`."""
    clicks = F.greatest(F.sum("clicks"), F.lit(0))
    return silver.groupBy("ad_id").agg(
        F.ln(as_double(exact_sum("spend")) / F.count("*")).alias("log_spend"),
        F.log1p(100 * clicks / F.sum("impressions")).alias("log_ctr"),
        (F.count_if(FLAG) / F.count("*")).alias("flagged_share"),
    )


def _nearest_centroid(centroids: Sequence[Point], scales: Point) -> Column:
    """Return the index of the centroid nearest to each ad."""

    def squared_distance(centroid: Point) -> Column:
        return sum(
            ((F.col(f) - coord) * scale) ** 2
            for f, coord, scale in zip(FEATURES, centroid, scales)
        )

    candidates = [
        F.struct(squared_distance(c), F.lit(k).alias("position"))
        for k, c in enumerate(centroids)
    ]
    return F.array_min(F.array(*candidates))["position"]


def _init_centroids(
    bin_means: np.ndarray, weights: np.ndarray, scales: Point, num_clusters: int
) -> list[Point]:
    """Return the best centroids from several weighted k-means++ runs on the histogram bins."""
    if len(bin_means) <= num_clusters:
        return bin_means.tolist()

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return (((bin_means[:, None] - centroids) * scales) ** 2).sum(axis=2)

    def run_trial(rng: np.random.Generator) -> np.ndarray:
        centroids = bin_means[[rng.choice(len(bin_means), p=weights / weights.sum())]]
        while len(centroids) < num_clusters:
            costs = weights * squared_distances(centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    bin_means[rng.choice(len(bin_means), p=costs / costs.sum())],
                ]
            )
        for _ in range(_SEEDING_STEPS):
            labels = squared_distances(centroids).argmin(axis=1)
            for k in np.unique(labels):
                centroids[k] = np.average(
                    bin_means[labels == k], axis=0, weights=weights[labels == k]
                )
        return centroids

    trials = [run_trial(np.random.default_rng(seed)) for seed in range(_SEEDING_TRIALS)]
    return min(
        trials, key=lambda centroids: weights @ squared_distances(centroids).min(axis=1)
    ).tolist()


def _run_kmeans(
    ads: DataFrame,
    centroids: list[Point],
    scales: Point,
    num_clusters: int,
    tolerance: float,
) -> Column:
    """Run Lloyd's algorithm on all ads and return the segment column, numbered by mean spend.

    Each iteration lowers the squared distances, so centroids can only repeat due to rounding.
    """
    feature_vector = F.array(*FEATURES)
    seen_centroids = []
    while centroids not in seen_centroids:
        seen_centroids.append(centroids)
        cluster_id = _nearest_centroid(centroids, scales)
        cluster_stats = ads.groupBy(cluster_id.alias("centre")).agg(
            F.array(*map(F.avg, FEATURES)).alias("mean"), F.count("*").alias("ads")
        )
        clusters = sorted(cluster_stats.collect(), key=lambda cluster: cluster.mean)
        segment_ids = {cluster.centre: rank for rank, cluster in enumerate(clusters)}
        segment = F.get(
            F.lit([segment_ids.get(k, 0) for k in range(len(centroids))]), cluster_id
        )
        centroids = [cluster.mean for cluster in clusters]
        if len(centroids) < num_clusters:
            # Too few non-empty clusters, so split one that has at least two distinct points.
            bounds = ads.groupBy(segment.alias("segment")).agg(
                F.min(feature_vector), F.max(feature_vector)
            )
            splittable = [
                (k, low, high)
                for k, low, high in sorted(bounds.collect())
                if low != high
            ]
            if splittable:
                k, low, high = splittable[0]
                centroids[k : k + 1] = [low, high]
                continue
        num_reassigned = ads.filter(
            _nearest_centroid(centroids, scales) != segment
        ).count()
        if num_reassigned <= tolerance * sum(cluster.ads for cluster in clusters):
            return segment
    raise RuntimeError("the segments do not settle; allow a larger tolerance")


def ad_segments(
    silver: DataFrame, num_clusters: int = 5, tolerance: float = 0.01
) -> DataFrame:
    """Return each ad's features and segment, where segment 0 has the lowest spend.

    Features are scaled to unit standard deviation; constant features are ignored. Iteration stops
    when the fraction of ads closer to another segment's centroid than to their own is at most
    `tolerance`. A tolerance of 0 requires full convergence.
    """
    ads = checkpoint(build_ad_features(silver))
    feature_stats = ads.agg(
        *(F.struct(F.max(f) - F.min(f), F.stddev_pop(f)) for f in FEATURES)
    ).first()
    scales = [
        1 / stddev if value_range else 0.0 for value_range, stddev in feature_stats
    ]
    bin_widths = [
        (value_range or 1.0) / _HISTOGRAM_STEPS for value_range, _ in feature_stats
    ]
    # Each feature has at most _HISTOGRAM_STEPS + 2 bins, regardless of the number of ads.
    histogram = sorted(
        ads.groupBy(
            *(F.floor(F.col(name) / width) for name, width in zip(FEATURES, bin_widths))
        )
        .agg(F.array(*map(F.avg, FEATURES)).alias("mean"), F.count("*").alias("ads"))
        .collect()
    )
    if not histogram:
        return ads.withColumn("segment", F.lit(0))
    bin_means, bin_counts = (
        np.array([row[name] for row in histogram]) for name in ("mean", "ads")
    )
    centroids = _init_centroids(bin_means, bin_counts, scales, num_clusters)
    return ads.withColumn(
        "segment", _run_kmeans(ads, centroids, scales, num_clusters, tolerance)
    )
