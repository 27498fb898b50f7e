"""Volatility and volume forecasts, each from one log-scale linear model pooled across tickers.

Features and target are deviations from the ticker's own recent baseline. This lets assets of any
scale share a model, and the forecast falls back to the baseline when there is no training data.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, lead, lit, log, stddev_samp

from quotemill.functions.days import is_weekend
from quotemill.functions.series import (
    date_ordered_window,
    is_last_bar_of_period,
    trailing_bars_window,
    log_ratio,
    lag_value,
)
from quotemill.functions.values import clip_symmetric, zero_if_null
from quotemill.models import linear
from quotemill.models.evaluation import Evaluation, evaluate
from quotemill.models.features import (
    robust_volatility,
    sqrt_abs_return,
    running_mean,
    with_running_sum,
)
from quotemill.operators.bars import BAR_KEY, compute_log_returns
from quotemill.session import checkpoint

HORIZON_BARS = 30

# Window lengths, in bars, for a ticker's baseline and for the features compared with it.
_VOLATILITY_BASELINE_BARS = 60
_VOLATILITY_WINDOWS = {"last_10": 10, "last_30": 30, "last_250": 250}
_VOLUME_BASELINE_BARS = 30
_VOLUME_WINDOWS = {"last_1": 1, "last_2": 2, "last_7": 7, "last_250": 250}

# Larger deviations from the baseline indicate bad ticks or stale feeds, and are clipped.
_MAX_LOG_DEVIATION = 2.0


def _deviation_from_baseline(log_value: Column) -> Column:
    return zero_if_null(clip_symmetric(log_value - col("level"), _MAX_LOG_DEVIATION))


def _fit_forecast(training_df: DataFrame, features: Sequence[str]) -> Column:
    coefficients = linear.fit(training_df, features, "target")
    return exp(col("level") + linear.predict(features, coefficients)).alias("forecast")


def _build_month_end_examples(bars: DataFrame) -> DataFrame:
    def log_volatility(n_bars: int) -> Column:
        return log(robust_volatility(running_mean(n_bars)))

    past_volatility = stddev_samp("log_return").over(trailing_bars_window(HORIZON_BARS))
    return (
        with_running_sum(compute_log_returns(bars), sqrt_abs_return("log_return"))
        .withColumn("past_volatility", past_volatility)
        .select(
            *BAR_KEY,
            "past_volatility",
            lead("past_volatility", HORIZON_BARS)
            .over(date_ordered_window())
            .alias("actual_volatility"),
            lead("date", HORIZON_BARS).over(date_ordered_window()).alias("known_on"),
            (
                is_last_bar_of_period("month")
                & (col("number") >= _VOLATILITY_BASELINE_BARS)
            ).alias("is_example"),
            log_volatility(_VOLATILITY_BASELINE_BARS).alias("level"),
            *(
                log_volatility(n_bars).alias(name)
                for name, n_bars in _VOLATILITY_WINDOWS.items()
            ),
        )
        .filter("is_example")
        .withColumns(
            {name: _deviation_from_baseline(col(name)) for name in _VOLATILITY_WINDOWS}
        )
        .withColumn("target", _deviation_from_baseline(log("actual_volatility")))
    )


def forecast_volatility(bars: DataFrame, start_date: date) -> Evaluation:
    """Forecast the volatility of the next 30 bars at each month's last bar from ``start_date`` on.

    The model combines volatility over short and long lookback windows. It is trained only on
    month ends whose next 30 bars all fall before ``start_date``.
    """
    past = col("past_volatility")
    actual = col("actual_volatility")
    examples = checkpoint(_build_month_end_examples(bars))
    training_df = examples.filter((col("known_on") < start_date) & (actual > 0))
    forecast_df = examples.filter(col("date") >= start_date).select(
        *BAR_KEY, past, actual, _fit_forecast(training_df, list(_VOLATILITY_WINDOWS))
    )
    return evaluate(
        "Volatility forecast, mean squared log ratio",
        forecast_df,
        is_tested=(past > 0) & (actual > 0),
        model_error=avg(log_ratio("forecast", actual) ** 2),
        naive_error=avg(log_ratio(past, actual) ** 2),
    )


def _build_volume_examples(bars: DataFrame) -> DataFrame:
    return (
        with_running_sum(bars.filter(col("volume") > 0), log("volume"))
        .select(
            *BAR_KEY,
            "volume",
            "number",
            lag_value("volume").alias("previous_volume"),
            is_weekend("date").cast("double").alias("weekend"),
            is_weekend(lag_value("date")).cast("double").alias("after_weekend"),
            running_mean(_VOLUME_BASELINE_BARS, skip=1).alias("level"),
            *(
                running_mean(n_bars, skip=1).alias(name)
                for name, n_bars in _VOLUME_WINDOWS.items()
            ),
        )
        .filter(col("number") > _VOLUME_BASELINE_BARS)
        .withColumns(
            {name: _deviation_from_baseline(col(name)) for name in _VOLUME_WINDOWS}
        )
        .withColumn("target", _deviation_from_baseline(log("volume")))
    )


def forecast_volume(bars: DataFrame, start_date: date) -> Evaluation:
    """Forecast each bar's volume from ``start_date`` on, using weekend flags and lagged volumes."""
    examples = checkpoint(_build_volume_examples(bars))
    training_df = examples.filter(col("date") < start_date)
    forecast = _fit_forecast(
        training_df, [*_VOLUME_WINDOWS, "weekend", "after_weekend"]
    )
    forecast_df = examples.filter(col("date") >= start_date).select(
        *BAR_KEY, "volume", "previous_volume", forecast
    )
    return evaluate(
        "Volume forecast, mean absolute log ratio",
        forecast_df,
        is_tested=lit(True),
        model_error=avg(F.abs(log_ratio("forecast", "volume"))),
        naive_error=avg(F.abs(log_ratio("previous_volume", "volume"))),
    )
