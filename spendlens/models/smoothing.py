"""Empirical Bayes smoothing of conversion rates for ads with few clicks.

Each objective's prior is fitted in two stages. A global search on a bounded-size histogram gives
an initial estimate. That estimate is then refined on the exact counts of all ads, with the
log-likelihood aggregated in Spark.
"""

import math
from itertools import product

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.models import beta_binomial
from spendlens.models.beta_binomial import HIGHEST, LOWEST
from spendlens.operators.joins import join_on
from spendlens.session import checkpoint

# Pickle the fitting code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(beta_binomial)

# For the initial estimate, counts that agree in this many leading bits share a bin.
_BIN_BITS = 14

# Step sizes for perturbing log(alpha) and log(beta), individually and jointly.
_STEP_SIZES = (0.001, 0.01, 0.1)


def smooth_conversion_rates(silver: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """Shrink each ad's conversion rate towards a beta prior fitted on all ads with its objective.

    A prior has converged when no step improves its mean log-likelihood by more than `tolerance`.
    """
    ad_totals = checkpoint(
        silver.where(
            (F.col("clicks") > 0) & F.col("conversions").between(0, F.col("clicks"))
        )
        .groupBy("objective", "ad_id")
        .agg(F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions"))
    )
    histograms = checkpoint(_build_count_histograms(ad_totals))
    priors = checkpoint(
        _refine_priors(_fit_initial_priors(histograms), histograms, tolerance)
    )
    while not priors.where("has_moved").isEmpty():
        priors = checkpoint(_refine_priors(priors, histograms, tolerance))

    successes = F.col("conversions") + F.col("prior_alpha")
    trials = F.col("clicks") + F.col("prior_alpha") + F.col("prior_beta")
    ads_with_priors = join_on(ad_totals, priors.drop("has_moved"), ["objective"])
    return ads_with_priors.withColumn("smoothed_rate", 100 * successes / trials)


def _build_count_histograms(ad_totals: DataFrame) -> DataFrame:
    """Count ads by number of hits, misses and trials: the likelihood's sufficient statistics."""
    counts = ad_totals.select(
        "objective",
        F.col("conversions").alias("hits"),
        (F.col("clicks") - F.col("conversions")).alias("misses"),
        F.col("clicks").alias("trials"),
    ).unpivot("objective", None, "tally", "value")
    return counts.groupBy("objective", "tally", "value").agg(F.count("*").alias("ads"))


def _fit_initial_priors(histograms: DataFrame) -> DataFrame:
    bin_width = F.pow(2, F.greatest(F.floor(F.log2("value")) + 1 - _BIN_BITS, F.lit(0)))
    bin_midpoint = F.floor(F.col("value") / bin_width) * bin_width + (bin_width - 1) / 2
    return (
        histograms.groupBy("objective", "tally", bin_midpoint.alias("value"))
        .agg(F.sum("ads").alias("ads"))
        .groupBy("objective")
        .applyInPandas(
            beta_binomial.fit_prior,
            "objective string, prior_alpha double, prior_beta double",
        )
    )


def _refine_priors(
    priors: DataFrame, histograms: DataFrame, tolerance: float
) -> DataFrame:
    """Run one local search step per objective; `has_moved` marks the priors that changed."""
    moves = sorted(
        {move for step in _STEP_SIZES for move in product((-step, 0.0, step), repeat=2)}
    )
    move = F.col("move")

    def perturb(name: str, step: Column) -> Column:
        value = F.col(name) * F.exp(step)
        return F.least(F.greatest(value, F.lit(LOWEST)), F.lit(HIGHEST)).alias(name)

    candidates = priors.withColumn(
        "move", F.explode(F.lit(list(map(list, moves))))
    ).select(
        "objective",
        ((move[0] == 0) & (move[1] == 0)).alias("stays"),
        F.struct(perturb("prior_alpha", move[0]), perturb("prior_beta", move[1])).alias(
            "prior"
        ),
    )

    alpha = F.col("prior.prior_alpha")
    beta = F.col("prior.prior_beta")
    count_type = F.col("tally")
    pseudocount = (
        F.when(count_type == "hits", alpha)
        .when(count_type == "misses", beta)
        .otherwise(alpha + beta)
    )
    log_gamma_ratio = _log_gamma(F.col("shifted")) - _log_gamma(F.col("shift"))
    signed_weight = F.when(count_type == "trials", -F.col("ads")).otherwise(
        F.col("ads")
    )
    log_likelihoods = (
        join_on(histograms, candidates, ["objective"])
        .withColumns({"shift": pseudocount, "shifted": pseudocount + F.col("value")})
        .groupBy("objective", "stays", "prior")
        .agg(
            (F.sum(signed_weight * log_gamma_ratio) / F.sum(signed_weight)).alias("fit")
        )
    )
    has_improved = F.max("fit") > F.max_by("fit", "stays") + tolerance
    best_prior = F.when(has_improved, F.max_by("prior", "fit")).otherwise(
        F.max_by("prior", "stays")
    )
    return (
        log_likelihoods.groupBy("objective")
        .agg(best_prior.alias("prior"), has_improved.alias("has_moved"))
        .select("objective", "prior.*", "has_moved")
    )


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, shifted by 6 for accuracy at any `x` > 0."""
    y = x + 6
    series = (y - 0.5) * F.ln(y) - y + 1 / (12 * y) - 1 / (360 * y * y * y)
    return (
        series
        + math.log(math.tau) / 2
        - F.ln(math.prod(x + offset for offset in range(6)))
    )
