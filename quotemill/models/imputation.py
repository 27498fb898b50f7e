"""Impute closes that are missing due to outages, for series that trade every day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    datediff,
    exp,
    explode,
    percentile_approx,
    regr_slope,
    struct,
    when,
)

from quotemill.functions.days import days_between
from quotemill.functions.series import (
    bar_number,
    lead_value,
    log_ratio,
    lag_value,
    series_window,
)
from quotemill.functions.values import clip_symmetric, zero_if_null
from quotemill.models.evaluation import Evaluation, evaluate
from quotemill.operators.bars import BAR_KEY, get_positive_daily_bars
from quotemill.operators.joins import prepare_lookup_table
from quotemill.session import checkpoint

HOLD_OUT_EVERY = 20

_MAX_RETURN = 0.2
_MAX_BETA = 2.0

# Shrink each day's mean return toward 0, as if this many extra tickers had a zero return.
_SHRINKAGE_TICKERS = 3


def filter_single_class_bars(raw_df: DataFrame, asset_class: str) -> DataFrame:
    """Return the bars with a positive close for tickers that only appear under ``asset_class``."""
    is_target_class = col("asset_class") == asset_class
    excluded_tickers = raw_df.filter(~is_target_class).select("ticker").distinct()
    return get_positive_daily_bars(raw_df.filter(is_target_class)).join(
        prepare_lookup_table(excluded_tickers), "ticker", "left_anti"
    )


def _pair_observed_bars(bars: DataFrame) -> DataFrame:
    """Pair each observed bar with the previous observed bar and any held-out bar between them."""
    is_held_out = (bar_number() % HOLD_OUT_EVERY == 0) & lead_value("date").isNotNull()
    return (
        bars.withColumn("is_hidden", is_held_out)
        .withColumn(
            "hidden", lag_value(when(col("is_hidden"), struct("date", "close")))
        )
        .filter(~col("is_hidden"))
        .select(
            *BAR_KEY,
            "hidden",
            lag_value("date").alias("start_date"),
            lag_value("close").alias("carried_close"),
            log_ratio("close", lag_value("close")).alias("step"),
        )
    )


def _compute_cumulative_market_return(bar_pairs: DataFrame) -> DataFrame:
    """Compute the cumulative market log return.

    The unpartitioned window is safe because the aggregate has only one row per day.
    """
    mean_return = F.sum(clip_symmetric("step", _MAX_RETURN)) / (
        count("*") + _SHRINKAGE_TICKERS
    )
    return (
        bar_pairs.filter(datediff("date", "start_date") == 1)
        .groupBy("date")
        .agg(mean_return.alias("market_return"))
        .select(
            "date",
            F.sum("market_return").over(Window.orderBy("date")).alias("market_level"),
        )
    )


def impute_closes(bars: DataFrame) -> Evaluation:
    """Impute the close for each missing day, holding out every 20th bar to evaluate the estimates.

    Each estimate linearly interpolates the surrounding log closes, then adds the ticker's beta
    times the market's deviation from its own linear interpolation. Held-out bars are excluded from
    all of these inputs.
    """
    bar_pairs = checkpoint(_pair_observed_bars(bars))
    market_df = broadcast(checkpoint(_compute_cumulative_market_return(bar_pairs)))
    market_return = col("market_level") - col("start_level")
    beta = regr_slope(clip_symmetric("step", _MAX_RETURN), "market_step").over(
        series_window()
    )
    gap_fraction = datediff("day", "start_date") / datediff("date", "start_date")
    market_deviation = (
        col("day_level") - col("start_level") - gap_fraction * col("market_step")
    )
    imputed_log_return = gap_fraction * col("step") + zero_if_null(
        clip_symmetric("beta", _MAX_BETA) * market_deviation
    )
    actual_close = when(col("hidden.date") == col("day"), col("hidden.close"))
    imputed_df = checkpoint(
        bar_pairs.join(market_df, "date", "left")
        .withColumn("start_level", lag_value("market_level"))
        .withColumn("market_step", market_return)
        .withColumn("beta", beta)
        .withColumn("day", explode(days_between("start_date", "date")))
        .join(market_df.toDF("day", "day_level"), "day", "left")
        .select(
            "ticker",
            col("day").alias("date"),
            when(actual_close.isNull(), "gap").otherwise("hidden").alias("kind"),
            actual_close.alias("actual_close"),
            "carried_close",
            (col("carried_close") * exp(imputed_log_return)).alias("estimate"),
        )
    )
    return evaluate(
        "Imputed closes, median absolute log ratio",
        imputed_df,
        is_tested=col("kind") == "hidden",
        model_error=percentile_approx(
            F.abs(log_ratio("estimate", "actual_close")), 0.5
        ),
        naive_error=percentile_approx(
            F.abs(log_ratio("carried_close", "actual_close")), 0.5
        ),
    )
