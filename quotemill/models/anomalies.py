"""Multivariate anomaly scores for bars, based on return, range, volume and peer signals."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    count,
    element_at,
    last,
    lit,
    log,
    log1p,
    sqrt,
    try_divide,
    when,
)

from quotemill.functions.series import (
    preceding_bars_window,
    date_ordered_window,
    log_ratio,
    series_window,
)
from quotemill.functions.values import clip_symmetric, zero_if_null, positive_or_null
from quotemill.models.features import robust_volatility, sqrt_abs_return
from quotemill.models.linear import predict, to_gram_matrix, gram_sums
from quotemill.operators.bars import BAR_KEY
from quotemill.operators.dimension import with_attribute
from quotemill.operators.joins import prepare_lookup_table
from quotemill.session import checkpoint, create_local_df

CAUSES = ("return", "range", "volume", "peer")
SIGNAL_COLUMNS = tuple(f"{cause}_signal" for cause in CAUSES)
REVIEW_THRESHOLD = 8.0

# Signals are clipped to this magnitude during fitting so that outliers do not skew the baseline.
_INLIER_LIMIT = 4.0

# Added to each signal's variance so that a constant signal cannot produce an infinite score.
_MIN_VARIANCE = 0.05

# A non-positive close is treated as a drop to this fraction of the last valid close.
_MIN_RATIO = 1e-3

_VOLUME_WINDOW_BARS = 20
_MODEL_SCHEMA = "asset_class string, whitening array<array<double>>, standardising array<array<double>>"


def _compute_ticker_signals(bars: DataFrame) -> DataFrame:
    """Compute return, range and volume signals against the ticker's baseline; nulls become 0."""
    history_window = date_ordered_window().rowsBetween(Window.unboundedPreceding, -1)
    last_valid_close = last(positive_or_null("close"), ignorenulls=True).over(
        history_window
    )
    close_ratio = when(col("close") > 0, col("close") / last_valid_close).otherwise(
        _MIN_RATIO
    )
    baseline_volatility = robust_volatility(
        avg(sqrt_abs_return("change")).over(series_window())
    )
    baseline_range = avg(clip_symmetric("span", 2 * _INLIER_LIMIT)).over(
        series_window()
    )
    baseline_log_volume = avg("size").over(preceding_bars_window(_VOLUME_WINDOW_BARS))
    return (
        bars.withColumn("change", log(close_ratio))
        .withColumn("size", log1p(when(col("volume") < 0, 0).otherwise(col("volume"))))
        .withColumn("volatility", baseline_volatility)
        .withColumn(
            "span",
            log_ratio(positive_or_null("high"), positive_or_null("low"))
            / col("volatility"),
        )
        .select(
            *BAR_KEY,
            "asset_class",
            "close",
            zero_if_null(col("change") / col("volatility")).alias("return_signal"),
            zero_if_null(col("span") - baseline_range).alias("range_signal"),
            zero_if_null(col("size") - baseline_log_volume).alias("volume_signal"),
        )
    )


def _with_peer_signal(signals: DataFrame) -> DataFrame:
    """Add the return signal's deviation from the same-day mean of the sector's other tickers."""
    clipped_return = clip_symmetric("return_signal", _INLIER_LIMIT)
    sector_totals = signals.groupBy("sector", "date").agg(
        F.sum(clipped_return).alias("total"), count("*").alias("members")
    )
    peer_mean = try_divide(col("total") - clipped_return, col("members") - 1)
    return signals.join(
        prepare_lookup_table(sector_totals), ["sector", "date"]
    ).withColumn("peer_signal", col("return_signal") - zero_if_null(peer_mean))


def _to_affine_coefficients(scaling: np.ndarray, mean: np.ndarray) -> list[list[float]]:
    """Return the intercept and slopes for each row of ``scaling @ (signals - mean)``."""
    return np.column_stack([-scaling @ mean, scaling]).tolist()


def _fit_class_scalers(signals: DataFrame) -> DataFrame:
    """Fit two affine transforms per asset class from the mean and covariance of its signals.

    Both scale the signals to zero mean and unit variance; ``whitening`` also decorrelates them.
    """
    clipped_df = signals.withColumns(
        {name: clip_symmetric(name, _INLIER_LIMIT) for name in SIGNAL_COLUMNS}
    )
    models = []
    for asset_class, sums in (
        clipped_df.groupBy("asset_class").agg(gram_sums(SIGNAL_COLUMNS)).collect()
    ):
        moments = to_gram_matrix(sums) / sums[0]
        mean = moments[0, 1:]
        covariance = (
            moments[1:, 1:] - np.outer(mean, mean) + _MIN_VARIANCE * np.eye(len(mean))
        )
        whitening = np.linalg.inv(np.linalg.cholesky(covariance))
        standardising = np.diag(np.diag(covariance) ** -0.5)
        models.append(
            (
                asset_class,
                _to_affine_coefficients(whitening, mean),
                _to_affine_coefficients(standardising, mean),
            )
        )
    return create_local_df(signals.sparkSession, models, _MODEL_SCHEMA)


def _transform_signals(scaler_column: str) -> list[Column]:
    return [
        predict(SIGNAL_COLUMNS, col(scaler_column)[row])
        for row in range(len(SIGNAL_COLUMNS))
    ]


def score_anomalies(bars: DataFrame, dimension: DataFrame) -> DataFrame:
    """Score every bar by its Mahalanobis distance from the typical bars of its asset class.

    ``main_cause`` is the signal with the largest absolute z-score.
    """
    signals = _with_peer_signal(
        checkpoint(with_attribute(_compute_ticker_signals(bars), dimension, "sector"))
    )
    score = sqrt(
        sum(component * component for component in _transform_signals("whitening"))
    )
    abs_z_scores = array(
        *(F.abs(z_score) for z_score in _transform_signals("standardising"))
    )
    main_cause_index = array_position("sizes", array_max("sizes")).cast("int")
    return (
        signals.join(broadcast(_fit_class_scalers(signals)), "asset_class")
        .withColumns({"score": score, "sizes": abs_z_scores})
        .select(
            *BAR_KEY,
            "asset_class",
            "close",
            *SIGNAL_COLUMNS,
            "score",
            element_at(lit(list(CAUSES)), main_cause_index).alias("main_cause"),
            (col("score") > REVIEW_THRESHOLD).alias("needs_review"),
        )
    )
