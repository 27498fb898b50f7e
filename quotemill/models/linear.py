"""Ridge regression from a Gram matrix, computed in one aggregation over any number of rows."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from quotemill.functions.values import zero_if_null

# Shrinks coefficients toward 0, equivalent to a prior of this many rows with no effect.
RIDGE_PENALTY = 1.0

# Floating-point sums vary slightly between runs, so round the coefficients for reproducibility.
_DECIMALS = 8


def _terms_with_intercept(columns: Sequence[str]) -> list[Column]:
    return [lit(1.0), *(col(name) for name in columns)]


def gram_sums(columns: Sequence[str]) -> Column:
    """Aggregate the Gram matrix of an intercept and ``columns`` as an upper-triangle array."""
    terms = _terms_with_intercept(columns)
    index_pairs = zip(*np.triu_indices(len(terms)))
    return array(*(zero_if_null(F.sum(terms[i] * terms[j])) for i, j in index_pairs))


def to_gram_matrix(sums: Sequence[float]) -> np.ndarray:
    """Expand :func:`gram_sums` output into a symmetric matrix. Entry [0, 0] is the row count."""
    size = int(np.sqrt(2 * len(sums)))
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = sums
    return matrix + np.triu(matrix, 1).T


def solve_ridge(gram: np.ndarray, penalty: float = RIDGE_PENALTY) -> list[float]:
    """Regress the last column on the others and return the intercept and slopes.

    All coefficients are 0 if there are no training rows.
    """
    normal_matrix = gram[:-1, :-1] + penalty * np.eye(len(gram) - 1)
    return np.linalg.solve(normal_matrix, gram[:-1, -1]).round(_DECIMALS).tolist()


def fit(df: DataFrame, features: Sequence[str], target: str) -> list[float]:
    """Fit a ridge regression of ``target`` on ``features``, none of which may be null."""
    return solve_ridge(
        to_gram_matrix(df.agg(gram_sums([*features, target])).first()[0])
    )


def predict(features: Sequence[str], coefficients: Sequence[float] | Column) -> Column:
    """Return the linear prediction, given the coefficients as a list or an array column."""
    return sum(
        term * coefficients[index]
        for index, term in enumerate(_terms_with_intercept(features))
    )
