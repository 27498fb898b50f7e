"""Validate the provider's price adjustments against its reported splits and dividends.

Loads rely on the adjusted close. Its ratio to the unadjusted close should be constant from day to
day and increase only on an ex-date, by the split ratio or by the dividend's share of the price.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    ifnull,
    lit,
    product,
    struct,
    when,
)

from quotemill.functions.days import to_day
from quotemill.functions.series import log_ratio, lag_value
from quotemill.functions.values import number, zero_if_null, positive_or_null
from quotemill.operators.bars import BAR_KEY
from quotemill.operators.symbols import get_valid_corporate_actions

# Prices are quoted to a few digits, so rounding noise in the ratio stays just below this value.
STEP_TOLERANCE = 0.002


def _compute_daily_ratios(provider_df: DataFrame, before: date) -> DataFrame:
    """Return the unadjusted close and adjustment ratio of the last valid bar per ticker and day."""
    last_bar = F.max(struct("date", "close", "adj_close"))
    return (
        provider_df.filter((number("close") > 0) & (number("adj_close") > 0))
        .filter(to_day("date") < before)
        .groupBy("ticker", to_day("date").alias("day"))
        .agg(
            last_bar.close.alias("close"),
            (last_bar.adj_close / last_bar.close).alias("ratio"),
        )
        .withColumnRenamed("day", "date")
    )


def _with_corporate_actions(
    ratios_df: DataFrame, actions_df: DataFrame, before: date
) -> DataFrame:
    """Add ``split`` and ``dividend``, assigning each to the first bar on or after its ex-date."""
    events_df = ratios_df
    for action_type in ("split", "dividend"):
        valid_df = get_valid_corporate_actions(actions_df, action_type, before).toDF(
            *BAR_KEY, action_type
        )
        events_df = events_df.unionByName(valid_df, allowMissingColumns=True)
    lookahead_window = Window.partitionBy("ticker").orderBy(desc("date"))
    next_bar_date = F.min(when(col("ratio").isNotNull(), col("date"))).over(
        lookahead_window
    )
    return (
        events_df.withColumn("date", next_bar_date)
        .filter(col("date").isNotNull())
        .groupBy(*BAR_KEY)
        .agg(
            F.max("close").alias("close"),
            F.max("ratio").alias("ratio"),
            product("split").alias("split"),
            F.sum("dividend").alias("dividend"),
        )
    )


def _is_within_tolerance(observed: Column | str, expected: Column | str) -> Column:
    return F.abs(log_ratio(observed, expected)) <= STEP_TOLERANCE


def check_adjustments(
    provider_df: DataFrame, actions_df: DataFrame, before: date
) -> DataFrame:
    """Compare the ``observed`` and ``expected`` ratio change on days with a change or an action.

    ``status`` is ``agrees``, ``no_notice`` for a change without a corporate action, ``not_applied``
    for an action without a change, or otherwise ``differs``. Actions outside the date range of the
    provider's bars cannot be checked.
    """
    dividend_factor = positive_or_null(
        1 - zero_if_null("dividend") / lag_value("close")
    )
    has_action = coalesce("split", "dividend").isNotNull()
    is_unchanged = _is_within_tolerance("observed", lit(1.0))
    status = (
        when(~has_action, "no_notice")
        .when(_is_within_tolerance("observed", "expected"), "agrees")
        .when(is_unchanged, "not_applied")
        .otherwise("differs")
    )
    return (
        _with_corporate_actions(
            _compute_daily_ratios(provider_df, before), actions_df, before
        )
        .withColumns(
            {
                "observed": col("ratio") / lag_value("ratio"),
                "expected": ifnull("split", lit(1.0)) / dividend_factor,
            }
        )
        .filter(col("observed").isNotNull() & (has_action | ~is_unchanged))
        .select(
            *BAR_KEY,
            "split",
            "dividend",
            "observed",
            "expected",
            status.alias("status")
        )
    )
