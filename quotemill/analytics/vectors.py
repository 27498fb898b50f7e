"""Build per-ticker log return vectors and convert batches of them to NumPy matrices."""

from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    datediff,
    lit,
    size,
    when,
)

from quotemill.operators.bars import filter_period_with_prior_close, with_log_returns

MIN_RETURNS = 60


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``."""

    start: date
    end: date

    @classmethod
    def year_through(cls, end: date) -> "Period":
        """Return the 365-day period ending on ``end``."""
        return cls(end - timedelta(364), end)

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1


def return_vectors(bars: DataFrame, period: Period, *aggregates: Column) -> DataFrame:
    """Aggregate the period's bars into one return vector per ticker, plus any extra ``aggregates``.

    ``returns`` holds the log returns and ``offsets`` their day offsets from the period start.
    """
    offset = when(col("log_return").isNotNull(), datediff("date", lit(period.start)))
    return (
        with_log_returns(filter_period_with_prior_close(bars, period.start, period.end))
        .filter(col("date") >= period.start)
        .groupBy("ticker")
        .agg(
            collect_list(offset).alias("offsets"),
            collect_list("log_return").alias("returns"),
            *aggregates,
        )
    )


def has_enough_returns() -> Column:
    """Check whether a vector has the ``MIN_RETURNS`` returns needed to compare it with others."""
    return size("returns") >= MIN_RETURNS


def non_constant_return_vectors(bars: DataFrame, period: Period) -> DataFrame:
    """Return the vectors that have enough returns and the non-zero variance needed to normalize."""
    is_non_constant = array_min("returns") < array_max("returns")
    return return_vectors(bars, period).filter(has_enough_returns() & is_non_constant)


def return_matrix(vectors: pa.Table | pa.RecordBatch, n_days: int) -> np.ndarray:
    """Build a dense ticker-by-day matrix of returns, with NaN for missing values."""
    lengths = np.asarray(pc.list_value_length(vectors["returns"]))
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    col_indices = np.asarray(pc.list_flatten(vectors["offsets"]))
    matrix = np.full((len(lengths), n_days), np.nan)
    matrix[row_indices, col_indices] = np.asarray(pc.list_flatten(vectors["returns"]))
    return matrix


def profile_matrix(vectors: pa.Table | pa.RecordBatch, n_days: int) -> np.ndarray:
    """Build the return matrix with mean-centred, L2-normalized rows and 0 for missing values."""
    returns = return_matrix(vectors, n_days)
    centred = np.nan_to_num(returns - np.nanmean(returns, axis=1, keepdims=True))
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def get_ticker_array(vectors: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the tickers as a NumPy object array for indexing and comparison."""
    return np.array(vectors["ticker"].to_pylist(), dtype=object)
