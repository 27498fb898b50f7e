"""The correlation prefilter has no false negatives and prunes most candidate pairs."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from quotemill.analytics.pearson import (
    Series,
    find_candidate_pairs,
    correlated_pair_mask,
)

DAYS = 200


def make_series(returns):
    finite_mask = np.isfinite(returns)
    offsets = [np.flatnonzero(row_mask) for row_mask in finite_mask]
    finite_returns = [row[row_mask] for row, row_mask in zip(returns, finite_mask)]
    return Series.of(pa.table({"offsets": offsets, "returns": finite_returns}), DAYS)


def generate_correlated_series(rng, num_groups):
    """Generate groups of three correlated series with a shared market factor and a few gaps."""
    factors = np.repeat(
        rng.normal(size=(num_groups, DAYS)), 3, axis=0
    ) + 0.6 * rng.normal(size=DAYS)
    returns = factors + rng.uniform(0.2, 1, (len(factors), 1)) * rng.normal(
        size=factors.shape
    )
    return np.where(rng.random(returns.shape) < 0.01, np.nan, returns)


@pytest.mark.parametrize("threshold", [-0.2, 0, 0.3, 0.7, 0.95])
@pytest.mark.parametrize("seed", range(3))
def test_finds_all_correlated_pairs_despite_gaps_spikes_trends_and_stale_prices(
    seed, threshold
):
    rng = np.random.default_rng(seed)
    returns = generate_correlated_series(rng, 60)
    for row in returns:
        day = rng.integers(70, 130)
        if rng.random() < 0.3:
            row[day:] += rng.choice([-30, 30])
        if rng.random() < 0.2:
            row[rng.integers(DAYS)] = 500
        if rng.random() < 0.1:
            row[:day] = 0
        gap_patterns = [
            slice(0),
            slice(0),
            slice(day),
            slice(day, None),
            slice(day % 3, None, 3),
        ]
        row[gap_patterns[rng.integers(len(gap_patterns))]] = np.nan
    expected = pd.DataFrame(returns.T).corr(min_periods=60).to_numpy() >= threshold

    actual = correlated_pair_mask(
        make_series(returns[:101]), make_series(returns), threshold
    )

    np.testing.assert_array_equal(actual, expected[:101])
    assert actual.sum() > 101


def test_prefilter_prunes_most_pairs():
    series = make_series(generate_correlated_series(np.random.default_rng(0), 400))
    candidate_count = sum(
        len(rows) * len(columns)
        for rows, columns in find_candidate_pairs(series, series, 0.7)
    )
    assert candidate_count < 0.05 * len(series.values) ** 2
