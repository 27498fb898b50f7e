"""Technical indicators along each ticker's bars."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    max_by,
    min_by,
    product,
    signum,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from quotemill.functions.series import (
    bar_number,
    preceding_bars_window,
    lead_value,
    trailing_bars_window,
    trailing_days_window,
    lag_value,
    expanding_window,
)
from quotemill.functions.values import zero_if_null, positive_or_null
from quotemill.operators.bars import BAR_KEY, with_returns
from quotemill.operators.indicators import (
    LONG_WINDOW_BARS,
    SHORT_WINDOW_BARS,
    moving_average,
)
from quotemill.operators.recursions import apply_per_series, exponential_moving_average

# Means of equal prices can differ in their last digits. A smaller relative gap is no signal.
PRICE_TOLERANCE = 1e-9


def is_above_with_tolerance(value: Column, level: Column, scale: Column) -> Column:
    """True if ``value`` exceeds ``level`` by more than rounding noise on prices of that scale."""
    return value - level > PRICE_TOLERANCE * scale


def calendar_indicators(bars: DataFrame) -> DataFrame:
    """Averages and volatility over calendar days, which mean the same for every asset class."""
    return with_returns(bars).select(
        *BAR_KEY,
        avg("close").over(trailing_days_window(7)).alias("ma_7d"),
        avg("close").over(trailing_days_window(30)).alias("ma_30d"),
        count("*").over(trailing_days_window(30)).cast("int").alias("bars_30d"),
        stddev_samp("daily_return")
        .over(trailing_days_window(30))
        .alias("volatility_30d"),
    )


def _with_trend_direction(bars: DataFrame) -> DataFrame:
    """Bars with a full long frame; ``direction`` is the side the short average is on, or null."""
    short, long = col("ma_7"), col("ma_30")
    direction = when(is_above_with_tolerance(short, long, long), "up").when(
        is_above_with_tolerance(long, short, long), "down"
    )
    return (
        bars.withColumns(
            {
                "ma_7": moving_average(SHORT_WINDOW_BARS),
                "ma_30": moving_average(LONG_WINDOW_BARS),
                "number": bar_number(),
            }
        )
        .where(col("number") >= LONG_WINDOW_BARS)
        .withColumn("direction", direction)
    )


def crossovers(bars: DataFrame) -> DataFrame:
    """The bars on which the 7-bar average changes sides with the 30-bar average."""
    return (
        _with_trend_direction(bars)
        .where(col("direction").isNotNull())
        .withColumn("crossed", col("direction") != lag_value("direction"))
        .where("crossed")
        .select(*BAR_KEY, "direction", "close", "ma_7", "ma_30")
    )


def crossover_strategy(bars: DataFrame) -> DataFrame:
    """Growth from holding only while the short average is above the long one, and from holding."""
    held = col("direction").eqNullSafe("up")
    steps = (
        _with_trend_direction(bars)
        .withColumns({"next_close": lead_value("close"), "was_held": lag_value(held)})
        .where(col("next_close").isNotNull())
    )
    step_growth = when(held, col("next_close") / col("close")).otherwise(1.0)
    return steps.groupBy("ticker").agg(
        count("*").cast("int").alias("steps"),
        count_if(held).cast("int").alias("held_steps"),
        count_if(held & ~col("was_held").eqNullSafe(True)).cast("int").alias("entries"),
        product(step_growth).alias("strategy_growth"),
        (max_by("next_close", "date") / min_by("close", "date")).alias("hold_growth"),
    )


def bollinger_bands(bars: DataFrame, frame: int = 20, width: float = 2.0) -> DataFrame:
    """Bands ``width`` population standard deviations around the mean of ``frame`` closes."""
    close = col("close")
    middle = col("middle_band")
    upper = middle + width * col("spread")
    lower = middle - width * col("spread")
    position = (
        when(is_above_with_tolerance(close, upper, middle), "above")
        .when(is_above_with_tolerance(lower, close, middle), "below")
        .otherwise("inside")
    )
    return (
        bars.withColumns(
            {
                "middle_band": moving_average(frame),
                "spread": stddev_pop("close").over(trailing_bars_window(frame)),
                "number": bar_number(),
            }
        )
        .where(col("number") >= frame)
        .select(
            *BAR_KEY,
            close,
            middle,
            upper.alias("upper_band"),
            lower.alias("lower_band"),
            position.alias("band_position"),
        )
    )


def macd(bars: DataFrame) -> DataFrame:
    """Exponential averages of span 12 and 26, their difference and its average of span 9."""

    def averages(close: np.ndarray) -> dict[str, np.ndarray]:
        fast = exponential_moving_average(close, 2 / 13)
        slow = exponential_moving_average(close, 2 / 27)
        signal = exponential_moving_average(fast - slow, 2 / 10)
        return {
            "ema_12": fast,
            "ema_26": slow,
            "macd": fast - slow,
            "macd_signal": signal,
        }

    outputs = "ema_12 double, ema_26 double, macd double, macd_signal double"
    return apply_per_series(bars, averages, ["close"], outputs)


def _wilder_average(values: np.ndarray, period: int) -> np.ndarray:
    """The mean of the first ``period`` values, then smoothed with weight ``1 / period``."""
    if len(values) < period:
        return values[:0]
    return exponential_moving_average(
        np.append(values[:period].mean(), values[period:]), 1 / period
    )


def rsi_and_atr(bars: DataFrame) -> DataFrame:
    """Wilder's relative strength index and average true range over 14 bars."""

    def smoothed(
        close: np.ndarray, high: np.ndarray, low: np.ndarray
    ) -> dict[str, np.ndarray]:
        change = np.diff(close)
        touched = np.stack([high[1:], low[1:], close[1:], close[:-1]])
        true_range = np.fmax.reduce(touched) - np.fmin.reduce(touched)
        gain = _wilder_average(np.maximum(change, 0), 14)
        moved = gain + _wilder_average(np.maximum(-change, 0), 14)
        strength = np.divide(gain, moved, out=np.full_like(gain, 0.5), where=moved > 0)
        return {"rsi_14": 100 * strength, "atr_14": _wilder_average(true_range, 14)}

    return apply_per_series(
        bars, smoothed, ["close", "high", "low"], "rsi_14 double, atr_14 double"
    )


def volume_indicators(bars: DataFrame) -> DataFrame:
    """Volume-weighted price, relative volume and on-balance volume. Unusable volumes count as 0."""
    volume = col("traded")
    frame = trailing_bars_window(LONG_WINDOW_BARS)
    direction = zero_if_null(signum(col("close") - col("previous_close")))
    vwap = try_divide(
        F.sum(col("close") * volume).over(frame), F.sum(volume).over(frame)
    )
    return bars.withColumns(
        {
            "traded": zero_if_null(positive_or_null("volume")),
            "previous_close": lag_value("close"),
        }
    ).select(
        *BAR_KEY,
        vwap.alias("vwap_30"),
        try_divide(
            volume, avg(volume).over(preceding_bars_window(LONG_WINDOW_BARS))
        ).alias("relative_volume"),
        F.sum(direction * volume).over(expanding_window()).alias("on_balance_volume"),
    )


def _rolling_argmax(days: np.ndarray, values: np.ndarray, span: int) -> np.ndarray:
    """For each bar, the index of the greatest value in the ``span`` days before; -1 without one.

    Values are replaced by their ranks, later bars ranking higher among equals, so that a rolling
    maximum in linear time also tells which bar holds the record.
    """
    by_value = np.argsort(values, kind="stable")
    calendar = np.full(days[-1] + 2, -1.0)
    calendar[days[by_value] + 1] = np.arange(len(values))
    best = (
        pd.Series(calendar)
        .rolling(span, min_periods=1)
        .max()
        .to_numpy()[days]
        .astype(int)
    )
    return np.where(best >= 0, by_value[best], -1)


def find_new_highs_lows(bars: DataFrame, span_days: int = 365) -> DataFrame:
    """Closes strictly above or below all of the past year, once a ticker is that old.

    A window function would go through the whole year again for every bar.
    """

    def records(date: np.ndarray, close: np.ndarray) -> dict[str, np.ndarray]:
        days = (date - date[0]).astype(int)
        high = _rolling_argmax(days, close, span_days)
        low = _rolling_argmax(days, -close, span_days)
        is_high = (high >= 0) & (close > close[high])
        is_low = (low >= 0) & (close < close[low])
        holder = np.where(is_high, high, low)
        results = {
            "kind": np.where(is_high, "high", np.where(is_low, "low", None)),
            "close": close,
            "previous_record": close[holder],
            "previous_record_date": date[holder],
        }
        return {name: values[days >= span_days] for name, values in results.items()}

    outputs = (
        "kind string, close double, previous_record double, previous_record_date date"
    )
    return apply_per_series(bars, records, ["date", "close"], outputs).where(
        col("kind").isNotNull()
    )
