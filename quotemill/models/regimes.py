"""Market regime detection per asset class with a two-state hidden Markov model."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, least, lit

from quotemill.functions.series import series_window
from quotemill.models.features import robust_volatility, sqrt_abs_return
from quotemill.operators.bars import compute_log_returns
from quotemill.operators.recursions import apply_per_series

# The relative variance of daily activity within a regime is a market-wide term plus a per-asset
# term divided by the number of assets observed that day.
_MARKET_NOISE = 0.12
_ASSET_NOISE = 0.57

_MAX_MOVE = 5.0
_MAX_ITERATIONS = 50
_OUTPUT_SCHEMA = "assets bigint, activity double, turbulence double, regime string, regime_activity double"


def _forward_backward(
    likelihood: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the daily posterior state probabilities and the expected transition counts."""
    forward = likelihood.copy()
    backward = np.ones_like(likelihood)
    for day in range(1, len(likelihood)):
        forward[day] *= forward[day - 1] @ transitions
        forward[day] /= forward[day].sum()
        backward[-day - 1] = transitions @ (likelihood[-day] * backward[-day])
        backward[-day - 1] /= backward[-day - 1].sum()
    posteriors = forward * backward
    pair_probs = (
        forward[:-1, :, None] * transitions * (likelihood * backward)[1:, None, :]
    )
    pair_probs /= pair_probs.sum(axis=(1, 2), keepdims=True)
    return posteriors / posteriors.sum(axis=1, keepdims=True), pair_probs.sum(axis=0)


def _fit_regimes(activity: np.ndarray, assets: np.ndarray) -> dict[str, np.ndarray]:
    """Fit a gamma-emission HMM with Baum-Welch, down-weighting days with few assets."""
    shape = 1 / (_MARKET_NOISE + _ASSET_NOISE / assets)
    means = np.array([0.8, 1.5]) * max(activity.mean(), 1e-6)
    transitions = np.array([[0.97, 0.03], [0.06, 0.94]])
    for _ in range(_MAX_ITERATIONS):
        log_lik = -shape[:, None] * (np.log(means) + activity[:, None] / means)
        posteriors, counts = _forward_backward(
            np.exp(log_lik - log_lik.max(axis=1, keepdims=True)), transitions
        )
        prev_means = means
        weights = posteriors * shape[:, None] + 1e-12
        means = np.maximum(activity @ weights / weights.sum(axis=0), 1e-6)
        # Laplace smoothing of the transition counts keeps both states reachable.
        transitions = (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
        if np.allclose(means, prev_means, rtol=1e-3):
            break
    turbulent_prob = posteriors[:, means.argmax()]
    return {
        "assets": assets,
        "activity": activity,
        "turbulence": turbulent_prob,
        "regime": np.where(turbulent_prob > 0.5, "turbulent", "calm"),
        "regime_activity": np.where(turbulent_prob > 0.5, means.max(), means.min()),
    }


def detect_market_regimes(bars: DataFrame) -> DataFrame:
    """Label each day as ``calm`` or ``turbulent`` per asset class.

    The model uses the full series, so labels depend on future data. ``activity`` is the day's mean
    absolute return, with each return scaled by its ticker's baseline volatility so that no single
    asset dominates. ``turbulence`` is the probability of the turbulent state, and
    ``regime_activity`` is the mean activity of the assigned state.
    """
    baseline_volatility = robust_volatility(
        avg(sqrt_abs_return("log_return")).over(series_window())
    )
    daily_activity = (
        compute_log_returns(bars)
        .withColumn(
            "move", least(F.abs("log_return") / baseline_volatility, lit(_MAX_MOVE))
        )
        .groupBy("asset_class", "date")
        .agg(avg("move").alias("activity"), count("*").alias("assets"))
    )
    return apply_per_series(
        daily_activity,
        _fit_regimes,
        ["activity", "assets"],
        _OUTPUT_SCHEMA,
        key="asset_class",
    )
