"""Range-based and realized volatility, liquidity metrics and dividend yields."""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    lag,
    max_by,
    sqrt,
    stddev_samp,
    trunc,
    when,
)

from quotemill.functions.days import floor_minutes
from quotemill.functions.series import log_ratio
from quotemill.functions.values import zero_if_null
from quotemill.operators.bars import turnover, with_log_returns
from quotemill.operators.intraday import get_latest_bars
from quotemill.operators.symbols import (
    first_unadjusted_ex_date,
    get_valid_corporate_actions,
    with_split_factor,
)

# Price impact is reported per this amount of turnover to keep the values readable.
IMPACT_UNIT = 1_000_000


def range_volatility(bars: DataFrame, min_bars: int = 10) -> DataFrame:
    """Compute monthly close-to-close and range-based volatility per ticker.

    The Parkinson (1980) and Garman-Klass (1980) estimators need far fewer bars for the same
    precision and are robust to splits and bad closes. They ignore overnight gaps and use only
    bars whose open and close lie within the high-low range. A month with fewer than ``min_bars``
    valid bars keeps its row, with null estimates.
    """
    low, high = col("low"), col("high")
    is_valid_bar = (
        (low > 0) & col("open").between(low, high) & col("close").between(low, high)
    )
    log_range_sq = when(is_valid_bar, log_ratio(high, low) ** 2)
    log_open_close_sq = log_ratio("close", "open") ** 2
    estimates = {
        "close_to_close": stddev_samp("log_return"),
        "parkinson": sqrt(avg(log_range_sq) / (4 * math.log(2))),
        "garman_klass": sqrt(
            avg(log_range_sq / 2 - (2 * math.log(2) - 1) * log_open_close_sq)
        ),
    }
    has_enough_bars = count(log_range_sq) >= min_bars
    return (
        with_log_returns(bars)
        .groupBy("ticker", trunc("date", "month").alias("month"))
        .agg(
            count(log_range_sq).cast("int").alias("bars"),
            *(
                when(has_enough_bars, estimate).alias(name)
                for name, estimate in estimates.items()
            ),
        )
    )


def realized_volatility(feed: DataFrame, slot_minutes: int = 15) -> DataFrame:
    """Compute the square root of the sum of squared intraday returns per ticker, source and day.

    Returns are taken between the last closes of successive time slots, which bounds their count
    per day regardless of a source's update frequency. ``largest_move`` shows when a single jump
    dominates the estimate.
    """
    group_keys = ["ticker", "source", "date"]
    slot_window = Window.partitionBy(*group_keys).orderBy("slot")
    log_return = col("log_return")
    return (
        get_latest_bars(feed)
        .filter(col("close") > 0)
        .groupBy(*group_keys, floor_minutes("bar_time", slot_minutes).alias("slot"))
        .agg(max_by("close", "bar_time").alias("close"))
        .withColumn("log_return", log_ratio("close", lag("close").over(slot_window)))
        .filter(log_return.isNotNull())
        .groupBy(*group_keys)
        .agg(
            count("*").cast("int").alias("returns"),
            sqrt(F.sum(log_return * log_return)).alias("volatility"),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )


def liquidity(bars: DataFrame) -> DataFrame:
    """Compute monthly liquidity metrics per ticker.

    ``price_impact`` is the mean absolute return per million of turnover (Amihud, 2002).
    ``untraded_share`` is the fraction of bars without a positive volume, and ``unmoved_share``
    is the fraction of returns that are zero.
    """
    log_return = col("log_return")
    return (
        with_log_returns(bars)
        .groupBy("ticker", trunc("date", "month").alias("month"))
        .agg(
            count("*").cast("int").alias("bars"),
            avg(zero_if_null(turnover())).alias("mean_turnover"),
            avg(IMPACT_UNIT * F.abs(log_return) / turnover()).alias("price_impact"),
            avg(turnover().isNull().cast("double")).alias("untraded_share"),
            avg((log_return == 0).cast("double")).alias("unmoved_share"),
        )
    )


def dividend_yields(
    bars: DataFrame, actions: DataFrame, report_date: date
) -> DataFrame:
    """Compute trailing 365-day dividends divided by the latest close, as of ``report_date``.

    Both are split-adjusted to the share count of the latest ingestion, even for a past report
    date: dividends for splits after their ex-date, and the close for splits not yet reflected
    when it was ingested. Only tickers with both a dividend and a close are returned.
    """
    end_exclusive = report_date + timedelta(1)
    latest_ingestion_date = (
        bars.agg(F.max("ingestion_date")).first()[0] or end_exclusive
    )
    splits = get_valid_corporate_actions(
        actions, "split", max(end_exclusive, latest_ingestion_date)
    )
    payments = get_valid_corporate_actions(actions, "dividend", end_exclusive).filter(
        col("ex_date") >= end_exclusive - timedelta(365)
    )
    dividends = (
        with_split_factor(payments, splits, since=date_add("ex_date", 1))
        .groupBy("ticker")
        .agg(
            count("*").cast("int").alias("payments"),
            F.sum(col("amount") / col("split_factor")).alias("dividends"),
        )
    )
    latest_bars = (
        bars.filter(col("date") < end_exclusive)
        .groupBy("ticker")
        .agg(
            *(
                max_by(name, "date").alias(name)
                for name in ("date", "close", "ingestion_date")
            )
        )
    )
    adjusted_close = col("close") / col("split_factor")
    return with_split_factor(
        latest_bars.join(dividends, "ticker"), splits, first_unadjusted_ex_date()
    ).select(
        "ticker",
        "date",
        adjusted_close.alias("close"),
        "payments",
        "dividends",
        (col("dividends") / adjusted_close).alias("dividend_yield"),
    )
