"""Maximum-likelihood fitting of a beta prior to a count histogram. Runs inside Spark tasks."""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd

COUNT_TYPES = ("hits", "misses", "trials")

# Search bounds for alpha and beta.
LOWEST, HIGHEST = 0.01, 10_000.0


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Compute log-gamma with Stirling's series, shifted by 6 to be accurate for all `x` > 0."""
    y = x + 6
    series = (y - 0.5) * np.log(y) - y + 1 / (12 * y) - 1 / (360 * y * y * y)
    return (
        series
        + math.log(math.tau) / 2
        - np.log(math.prod(x + step for step in range(6)))
    )


def _golden_section_search(
    func: Callable[[float], float], low: float, high: float, tolerance: float
) -> float:
    """Find the argmax of a unimodal function by golden-section search."""
    inv_phi = (math.sqrt(5) - 1) / 2
    best = low + inv_phi * (high - low)
    best_value = func(best)
    while abs(high - low) > tolerance:
        probe = low + inv_phi * (best - low)
        probe_value = func(probe)
        if probe_value > best_value:
            high, best, best_value = best, probe, probe_value
        else:
            low, high = high, probe
    return best


def fit_prior(histogram: pd.DataFrame) -> pd.DataFrame:
    """Fit one objective's beta prior from the number of `ads` per `tally` and `value`.

    For a fixed concentration (alpha + beta), the likelihood is unimodal in the prior odds. The
    profile likelihood of the concentration can be multimodal, so a full grid search runs first.
    """
    bins = histogram.sort_values(["tally", "value"])
    values = bins["value"].to_numpy()
    type_indices = bins["tally"].map(COUNT_TYPES.index).to_numpy()
    shares = bins["ads"] / bins.groupby("tally")["ads"].transform("sum")
    weights = shares.where(bins["tally"] != "trials", -shares).to_numpy()

    def log_likelihood(alpha: float, beta: float) -> float:
        shifts = np.array([alpha, beta, alpha + beta])[type_indices]
        log_beta = math.lgamma(alpha) + math.lgamma(beta) - math.lgamma(alpha + beta)
        return (weights * _log_gamma(values + shifts)).sum() - log_beta

    def fit_alpha_beta(log_concentration: float) -> tuple[float, float]:
        concentration = math.exp(log_concentration)
        min_param = max(LOWEST, concentration - HIGHEST)
        max_log_odds = math.log((concentration - min_param) / min_param)

        def to_params(log_odds: float) -> tuple[float, float]:
            return concentration / (1 + math.exp(-log_odds)), concentration / (
                1 + math.exp(log_odds)
            )

        return to_params(
            _golden_section_search(
                lambda log_odds: log_likelihood(*to_params(log_odds)),
                -max_log_odds,
                max_log_odds,
                1e-5,
            )
        )

    def profile_log_likelihood(log_concentration: float) -> float:
        return log_likelihood(*fit_alpha_beta(log_concentration))

    grid = np.linspace(math.log(2 * LOWEST), math.log(2 * HIGHEST), 21)
    best_index = int(np.argmax([profile_log_likelihood(point) for point in grid]))
    bracket = grid[max(best_index - 1, 0)], grid[min(best_index + 1, len(grid) - 1)]
    alpha, beta = np.clip(
        fit_alpha_beta(_golden_section_search(profile_log_likelihood, *bracket, 1e-4)),
        LOWEST,
        HIGHEST,
    )
    return histogram[["objective"]].head(1).assign(prior_alpha=alpha, prior_beta=beta)
