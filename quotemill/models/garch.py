"""A GARCH(1,1) model of volatility clustering, fitted separately for each ticker.

Variance targeting sets ``omega`` so that the long-run variance equals the sample variance. A bar's
variance is then the long-run variance plus ``alpha`` times an exponentially decayed sum of past
shocks. That sum is computed once per ``beta`` and reused for every ``alpha``, so the likelihood
can be maximized by a vectorized coarse-to-fine grid search.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sqrt

from quotemill.operators.recursions import apply_per_series, solve_linear_recurrence

# With fewer returns, volatility clustering cannot be distinguished from noise.
MIN_RETURNS = 100
MAX_PERSISTENCE = 0.999

# Absolute returns above this multiple of their 90th percentile are treated as bad ticks and capped.
_OUTLIER_MULTIPLE = 5

_GRID_POINTS = 7
_GRID_REFINEMENTS = 4
_OUTPUT_COLUMNS = (
    "log_return",
    "conditional_volatility",
    "next_volatility",
    "omega",
    "alpha",
    "beta",
)


def _relative_variances(
    squared_returns: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> np.ndarray:
    """Return conditional variances as multiples of the long-run variance.

    The result has shape (beta, alpha, bar) and includes a one-step-ahead forecast as its last bar.
    """
    shocks = np.tile(np.append(0.0, squared_returns - 1), (len(betas), 1))
    return (
        1
        + alphas[:, None] * solve_linear_recurrence(shocks, betas[:, None])[:, None, :]
    )


def _maximize_likelihood(squared_returns: np.ndarray) -> tuple[float, float]:
    """Return the ``alpha`` and ``beta`` that maximize the Gaussian likelihood.

    ``squared_returns`` must be normalized to mean 1.
    """
    # Search over sqrt(1 - beta) for finer resolution near 1, where the likelihood is sharpest.
    center = np.array([0.21, 0.55])
    radius = np.array([0.21, 0.45])
    for _ in range(_GRID_REFINEMENTS):
        alphas, beta_coords = np.linspace(
            center - radius, center + radius, _GRID_POINTS
        ).T.clip(0, 1)
        betas = np.minimum(1 - beta_coords**2, MAX_PERSISTENCE)
        variances = np.maximum(
            _relative_variances(squared_returns, alphas, betas)[..., :-1], 1e-9
        )
        loss = (np.log(variances) + squared_returns / variances).sum(axis=2)
        loss[alphas + betas[:, None] > MAX_PERSISTENCE] = np.inf
        beta_index, alpha_index = np.unravel_index(loss.argmin(), loss.shape)
        center = np.array([alphas[alpha_index], beta_coords[beta_index]])
        radius = radius * 0.45
    return alphas[alpha_index], betas[beta_index] if alphas[alpha_index] else 0.0


def _fit_series(close: np.ndarray) -> dict[str, np.ndarray]:
    returns = np.diff(np.log(close))
    if not len(returns):
        return dict.fromkeys([*_OUTPUT_COLUMNS, "is_fitted"], returns)
    is_fitted = len(returns) >= MIN_RETURNS
    abs_deviations = np.abs(returns - np.median(returns))
    squared_returns = (
        np.minimum(abs_deviations, _OUTLIER_MULTIPLE * np.quantile(abs_deviations, 0.9))
        ** 2
    )
    long_run_variance = squared_returns.mean()
    squared_returns = (
        squared_returns / long_run_variance
        if long_run_variance
        else np.ones_like(squared_returns)
    )
    alpha, beta = _maximize_likelihood(squared_returns) if is_fitted else (0.0, 0.0)
    variances = (
        long_run_variance
        * _relative_variances(squared_returns, np.array([alpha]), np.array([beta]))[
            0, 0
        ]
    )
    return {
        "log_return": returns,
        "conditional_volatility": np.sqrt(variances[:-1]),
        "next_volatility": np.sqrt(variances[1:]),
        "omega": np.full_like(returns, long_run_variance * (1 - alpha - beta)),
        "alpha": np.full_like(returns, alpha),
        "beta": np.full_like(returns, beta),
        "is_fitted": np.full(len(returns), is_fitted),
    }


def fit_garch_volatility(bars: DataFrame) -> DataFrame:
    """Estimate the conditional and next-bar volatility for each bar that has a return.

    The variance of the next bar is ``omega + alpha * return**2 + beta * variance``. The parameters
    are fitted on the ticker's whole history and repeated on all its rows. With under 100 returns
    ``is_fitted`` is false, ``alpha`` and ``beta`` are 0, and the volatility is constant.
    """
    output_schema = ", ".join(f"{name} double" for name in _OUTPUT_COLUMNS)
    fitted_df = apply_per_series(
        bars, _fit_series, ["close"], f"{output_schema}, is_fitted boolean"
    )
    long_run_variance = col("omega") / (1 - col("alpha") - col("beta"))
    return fitted_df.withColumn("long_run_volatility", sqrt(long_run_variance))
