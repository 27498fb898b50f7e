"""Vectorized rolling indicators for full price histories.

Spark re-aggregates a sliding window frame for every row, which dominates the cost of a large build.
This module performs the same operations in the same order on a whole Arrow batch at once, so the
results are bit-identical to those of :func:`~quotemill.operators.indicators.with_indicators`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from quotemill.operators.indicators import (
    INDICATOR_LOOKBACK_BARS,
    LONG_WINDOW_BARS,
    SHORT_WINDOW_BARS,
)
from quotemill.schemas import INDICATOR_COLUMNS


def with_indicators_vectorized(bars: DataFrame) -> DataFrame:
    """Add the four indicator columns. Bars must have a close and be unique on ticker and date.

    Input that is already partitioned by ticker is not shuffled again. Each task holds one batch in
    memory at a time, regardless of series length.
    """
    indicator_fields = [StructField(name, DoubleType()) for name in INDICATOR_COLUMNS]
    sorted_bars = bars.repartition("ticker").sortWithinPartitions("ticker", "date")
    return sorted_bars.mapInArrow(
        _append_indicators, StructType([*bars.schema, *indicator_fields])
    )


def _append_indicators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lookback = []
    for batch in batches:
        bars = pa.concat_batches([*lookback, batch.select(["ticker", "close"])])
        with np.errstate(all="ignore"):
            indicators = _compute_indicators(
                bars["close"].to_numpy(), _positions_within_ticker(bars["ticker"])
            )
        batch_indicators = [
            indicators[name][len(bars) - len(batch) :] for name in INDICATOR_COLUMNS
        ]
        yield pa.record_batch(
            [*batch.columns, *batch_indicators],
            [*batch.schema.names, *INDICATOR_COLUMNS],
        )
        lookback = [bars[-INDICATOR_LOOKBACK_BARS:]]


def _positions_within_ticker(tickers: pa.Array) -> np.ndarray:
    """Return each bar's 0-based position within its ticker. Null is treated as a regular ticker."""
    codes = pc.dictionary_encode(tickers, null_encoding="encode").indices.to_numpy()
    row_indices = np.arange(len(codes))
    return row_indices - np.maximum.accumulate(
        np.where(np.diff(codes, prepend=-1) != 0, row_indices, 0)
    )


def _compute_indicators(
    closes: np.ndarray, positions: np.ndarray
) -> dict[str, pa.Array]:
    prev_closes = np.roll(closes, 1)
    returns = (closes - prev_closes) / prev_closes
    has_return = (positions > 0) & (prev_closes != 0)
    return {
        "daily_return": pa.array(returns, mask=~has_return),
        "ma_7": _rolling_mean(closes, positions, SHORT_WINDOW_BARS),
        "ma_30": _rolling_mean(closes, positions, LONG_WINDOW_BARS),
        "volatility_30d": _rolling_stddev(
            returns, has_return, positions, LONG_WINDOW_BARS
        ),
    }


def _iter_lagged_values(
    values: np.ndarray, window_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(lag, lagged_values)`` for each lag in the window, largest lag first."""
    padded = np.concatenate([np.zeros(window_size, values.dtype), values])
    for lag in reversed(range(window_size)):
        yield lag, padded[window_size - lag :][: len(values)]


def _rolling_mean(
    values: np.ndarray, positions: np.ndarray, window_size: int
) -> pa.Array:
    total = np.zeros(len(values))
    for lag, lagged_values in _iter_lagged_values(values, window_size):
        np.add(total, lagged_values, out=total, where=positions >= lag)
    return pa.array(total / np.minimum(positions + 1, window_size))


def _rolling_stddev(
    values: np.ndarray, is_valid: np.ndarray, positions: np.ndarray, window_size: int
) -> pa.Array:
    """Compute the rolling sample standard deviation of valid values with Welford's algorithm."""
    count, mean, m2 = np.zeros((3, len(values)))
    for (lag, lagged_values), (_, lagged_is_valid) in zip(
        _iter_lagged_values(values, window_size),
        _iter_lagged_values(is_valid, window_size),
    ):
        update_mask = lagged_is_valid & (positions >= lag)
        count += update_mask
        delta = lagged_values - mean
        mean_increment = delta / count
        np.add(mean, mean_increment, out=mean, where=update_mask)
        np.add(m2, delta * (delta - mean_increment), out=m2, where=update_mask)
    return pa.array(np.sqrt(m2 / (count - 1)), mask=count < 2)
