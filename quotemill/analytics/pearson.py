"""Pearson correlation of return series using pairwise-complete observations."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quotemill.analytics.vectors import MIN_RETURNS, return_matrix

# Group size for pruning candidate pairs. Series are grouped by similar trading calendars.
GROUP_SIZE = 16
# A variance below this fraction of its sum of squares is rounding error and is treated as zero.
_ZERO_VARIANCE_TOLERANCE = 1e-12
# Loosen the bound by this fraction of the sum of squares so that rounding cannot prune a valid pair.
_BOUND_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Series:
    """Ticker-by-day return matrix. The ``present`` mask is 1 where a return exists, otherwise 0.

    ``values`` holds the median-centred returns, which keeps sums small and makes a constant run of
    returns exactly zero. Missing days are filled with 0.
    """

    values: np.ndarray
    present: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Table, days: int) -> "Series":
        """Build a ``Series`` from a block of return vectors."""
        returns = return_matrix(vectors, days)
        present = np.isfinite(returns)
        median_index = present.sum(axis=1, keepdims=True) // 2
        median = np.take_along_axis(np.sort(returns, axis=1), median_index, axis=1)
        return cls(np.where(present, returns - median, 0), present.astype(float))

    def __getitem__(self, rows: np.ndarray) -> "Series":
        return Series(self.values[rows], self.present[rows])

    def groups(self) -> np.ndarray:
        """Group row indices by similar calendar, padding the last group with its final index."""
        leading_gap = self.present.argmax(axis=1)
        trailing_gap = self.present[:, ::-1].argmax(axis=1)
        order = np.lexsort(
            (self.present.sum(axis=1), leading_gap // 7, trailing_gap // 7)
        )
        return np.pad(order, (0, -len(order) % GROUP_SIZE), "edge").reshape(
            -1, GROUP_SIZE
        )


def pairwise_correlations(x: Series, y: Series) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared day count and correlation for each pair of rows from ``x`` and ``y``.

    The correlation uses only the shared days and is NaN if either series is constant over them.
    """
    shared_days = x.present @ y.present.T
    sum_x = x.values @ y.present.T
    sum_y = x.present @ y.values.T
    squares_x = shared_days * (x.values**2 @ y.present.T)
    squares_y = shared_days * (x.present @ (y.values**2).T)
    scaled_var_x = squares_x - sum_x**2
    scaled_var_y = squares_y - sum_y**2
    both_vary = (scaled_var_x > _ZERO_VARIANCE_TOLERANCE * squares_x) & (
        scaled_var_y > _ZERO_VARIANCE_TOLERANCE * squares_y
    )
    denominator = np.sqrt(np.where(both_vary, scaled_var_x * scaled_var_y, np.nan))
    return shared_days, np.clip(
        (shared_days * (x.values @ y.values.T) - sum_x * sum_y) / denominator, -1, 1
    )


def _compute_group_bounds(
    x: Series, calendars: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the norm's lower bound and the mean term's upper bound per row and calendar group.

    Over the days shared with any group member, the norm is the L2 norm of the mean-centred values,
    and the mean term is ``abs(sum) / sqrt(count)``. Those days include the row's days in the
    intersection of the group's calendars, and the norm cannot decrease as days are added. The norm
    bound is NaN where too few days can be shared.
    """
    intersection = calendars.min(axis=1).T
    union = calendars.max(axis=1).T
    days = x.present @ intersection
    total = x.values @ intersection
    squares = x.values**2
    min_norm = squares @ (
        intersection - _BOUND_TOLERANCE * union
    ) - total**2 / np.maximum(days, 1)
    min_norm = np.where(
        x.present @ union >= MIN_RETURNS, np.sqrt(min_norm.clip(0)), np.nan
    )
    half_difference = (union - intersection) / 2
    max_abs_sum = (
        np.abs(total + x.values @ half_difference) + np.abs(x.values) @ half_difference
    )
    return min_norm, max_abs_sum / np.sqrt(np.maximum(days, MIN_RETURNS))


def find_candidate_pairs(
    x: Series, y: Series, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of ``x`` and ``y`` covering all pairs that reach a positive ``threshold``.

    The correlation is at most (dot product + product of mean terms) / (product of centred norms).
    This bound needs one matrix multiplication for all pairs, while the exact correlation needs six.
    """
    x_groups, y_groups = x.groups(), y.groups()
    x_norm, x_mean_term = _compute_group_bounds(x, y.present[y_groups])
    y_norm, y_mean_term = (
        bound[y_groups] for bound in _compute_group_bounds(y, x.present[x_groups])
    )
    dot_products = x.values @ y.values[y_groups.ravel()].T
    for group_index, rows in enumerate(x_groups):
        upper_bound = dot_products[rows].reshape(len(rows), *y_groups.shape)
        upper_bound += x_mean_term[rows, :, None] * y_mean_term[..., group_index]
        is_candidate = (
            upper_bound >= threshold * x_norm[rows, :, None] * y_norm[..., group_index]
        )
        if is_candidate.any():
            yield np.unique(rows[is_candidate.any(axis=(1, 2))]), np.unique(
                y_groups[is_candidate.any(0)]
            )


def correlated_pair_mask(x: Series, y: Series, threshold: float) -> np.ndarray:
    """Return a mask of the row pairs with enough shared days and correlation >= ``threshold``."""
    mask = np.zeros((len(x.values), len(y.values)), bool)
    all_pairs = [tuple(map(np.arange, mask.shape))]
    for rows, columns in (
        find_candidate_pairs(x, y, threshold) if threshold > 0 else all_pairs
    ):
        shared_days, correlations = pairwise_correlations(x[rows], y[columns])
        mask[np.ix_(rows, columns)] = (shared_days >= MIN_RETURNS) & (
            correlations >= threshold
        )
    return mask
