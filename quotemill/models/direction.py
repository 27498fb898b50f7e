"""Predict the probability that the next close is higher, with monthly walk-forward refits."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, count, exp, trunc, try_divide

from quotemill.functions.series import bar_number, lead_value, relative_change
from quotemill.functions.values import clip_symmetric, zero_if_null
from quotemill.models import linear
from quotemill.operators.bars import BAR_KEY
from quotemill.operators.indicators import LONG_WINDOW_BARS, with_indicators
from quotemill.session import checkpoint, create_local_df

FEATURES = ("last_move", "short_trend", "long_trend", "is_frozen")
_MAX_MOVE = 4.0

# Signals are weak, so regularize with a prior equivalent to this many bars at even odds.
_RIDGE_PENALTY = 100.0

# The logistic function has slope 1/4 at probability 0.5.
_LOG_ODDS_PER_PROBABILITY = 4

_MODEL_SCHEMA = (
    "month date, coefficients array<double>, base_rate double, training_bars bigint"
)


def _build_examples(bars: DataFrame) -> DataFrame:
    """Build volatility-scaled features for each bar, labeled with the next bar's direction."""

    def scale_by_volatility(change: Column) -> Column:
        return zero_if_null(
            clip_symmetric(try_divide(change, "volatility_30d"), _MAX_MOVE)
        )

    return (
        with_indicators(bars)
        .withColumns(
            {
                "number": bar_number(),
                "went_up": lead_value("close") > col("close"),
                "known_in": trunc(lead_value("date"), "month"),
            }
        )
        .filter(col("number") > LONG_WINDOW_BARS)
        .select(
            *BAR_KEY,
            "went_up",
            "known_in",
            scale_by_volatility(col("daily_return")).alias("last_move"),
            scale_by_volatility(relative_change("close", "ma_7")).alias("short_trend"),
            scale_by_volatility(relative_change("ma_7", "ma_30")).alias("long_trend"),
            (col("daily_return") == 0).cast("double").alias("is_frozen"),
        )
    )


def _fit_monthly_models(examples: DataFrame) -> DataFrame:
    """Fit one model per month on the outcomes known before that month began.

    Gram sums are additive across months, so a single pass fits every model. With probabilities
    near 0.5, least squares on the outcome is the first Newton step of logistic regression and
    closely approximates the full fit.
    """
    month = trunc("date", "month").alias("month")
    monthly_sums = (
        examples.withColumn("outcome", col("went_up").cast("double") - 0.5)
        .groupBy(month, "known_in")
        .agg(linear.gram_sums([*FEATURES, "outcome"]).alias("sums"))
        .collect()
    )
    models = []
    for month_start in sorted({row.month for row in monthly_sums}):
        training_sums = [
            row.sums
            for row in monthly_sums
            if row.known_in and row.known_in < month_start
        ]
        gram = linear.to_gram_matrix(
            sum(training_sums, np.zeros(len(monthly_sums[0].sums)))
        )
        base_rate = 0.5 + gram[0, -1] / max(gram[0, 0], 1)
        models.append(
            (
                month_start,
                linear.solve_ridge(gram, _RIDGE_PENALTY),
                base_rate,
                int(gram[0, 0]),
            )
        )
    return create_local_df(examples.sparkSession, models, _MODEL_SCHEMA)


def predict_next_bar_direction(bars: DataFrame) -> DataFrame:
    """Return each bar's ``up_probability``, historical ``base_rate`` and, once known, ``went_up``.

    Every bar after a ticker's first 30 has a row, and every probability is out of sample. Each
    model is trained on ``training_bars`` earlier outcomes; the fewer there are, the closer the
    probability stays to 0.5.
    """
    examples = checkpoint(_build_examples(bars))
    log_odds = _LOG_ODDS_PER_PROBABILITY * linear.predict(FEATURES, col("coefficients"))
    return (
        examples.withColumn("month", trunc("date", "month"))
        .join(broadcast(_fit_monthly_models(examples)), "month")
        .withColumn("up_probability", 1 / (1 + exp(-log_odds)))
        .select(
            *BAR_KEY, "month", "up_probability", "base_rate", "went_up", "training_bars"
        )
    )


def build_monthly_scorecard(predictions: DataFrame) -> DataFrame:
    """Compute the monthly hit rate and the Brier scores of the model and the base rate."""
    outcome = col("went_up").cast("double")
    is_hit = (col("up_probability") > 0.5) == col("went_up")
    return (
        predictions.filter(outcome.isNotNull())
        .groupBy("month")
        .agg(
            count("*").alias("bars"),
            avg(outcome).alias("up_share"),
            avg(is_hit.cast("double")).alias("hit_rate"),
            avg((col("up_probability") - outcome) ** 2).alias("brier_score"),
            avg((col("base_rate") - outcome) ** 2).alias("base_rate_brier_score"),
        )
    )
