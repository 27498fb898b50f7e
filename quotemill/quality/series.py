"""Per-ticker time series checks: gaps, stale prices, return outliers and scale breaks."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    median,
    sequence,
    try_divide,
    when,
)

from quotemill.functions.days import days_between, is_weekend
from quotemill.functions.series import (
    bar_number,
    preceding_bars_window,
    date_ordered_window,
    lead_value,
    log_ratio,
    lag_value,
    expanding_window,
    series_window,
)
from quotemill.functions.tickers import home_market
from quotemill.operators.bars import BAR_KEY, compute_log_returns
from quotemill.operators.symbols import first_unadjusted_ex_date, with_split_factor

# Just below the smallest common split ratio, 2-for-1.
BREAK_RATIO = 1.8


def calendar_gaps(bars_df: DataFrame, holidays_df: DataFrame) -> DataFrame:
    """Find ranges of missing trading days between consecutive bars. Crypto trades every day.

    ``holidays_df`` is safe to broadcast: it has at most one row per market and day, regardless of
    the number of tickers.
    """
    closed_days_df = holidays_df.select(col("holiday_date").alias("day"), "market")
    trades_daily = col("asset_class") == "crypto"
    missing_days_df = (
        bars_df.withColumn("previous_date", lag_value("date"))
        .withColumn("day", explode(days_between("previous_date", "date")))
        .filter(trades_daily | ~is_weekend("day"))
        .withColumn("market", when(~trades_daily, home_market("ticker")))
        .join(broadcast(closed_days_df), ["day", "market"], "left_anti")
    )
    return (
        missing_days_df.groupBy(*BAR_KEY)
        .agg(
            F.min("day").alias("first_missing"),
            F.max("day").alias("last_missing"),
            count("*").cast("int").alias("missing_days"),
        )
        .drop("date")
    )


def fill_calendar(bars_df: DataFrame) -> DataFrame:
    """Return one row per day from a ticker's first bar to its last, forward-filling the close."""
    valid_through = coalesce(date_sub(lead_value("date"), 1), "date")
    return (
        bars_df.withColumns(
            {"price_date": col("date"), "days": sequence("date", valid_through)}
        )
        .select("ticker", explode("days").alias("date"), "close", "price_date")
        .withColumn("is_filled", col("price_date") < col("date"))
    )


def find_stale_price_runs(bars_df: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least ``min_bars`` consecutive bars with an identical close."""
    close = col("close")
    flagged_df = bars_df.withColumns(
        {
            "number": bar_number(),
            "starts_run": ~close.eqNullSafe(lag_value("close")),
            "next_close": lead_value("close"),
        }
    )

    def get_run_start(col_name: str) -> Column:
        return F.max(when(col("starts_run"), col(col_name))).over(expanding_window())

    run_length = col("number") - get_run_start("number") + 1
    return (
        flagged_df.withColumns(
            {"start_date": get_run_start("date"), "bars": run_length}
        )
        .filter(~close.eqNullSafe(col("next_close")) & (col("bars") >= min_bars))
        .select(
            "ticker",
            "start_date",
            col("date").alias("end_date"),
            "bars",
            close,
            col("next_close").isNull().alias("ongoing"),
        )
    )


def price_outliers(
    bars_df: DataFrame, threshold: float = 10, min_returns: int = 30
) -> DataFrame:
    """Find log returns over ``threshold`` median absolute deviations from the ticker's median."""
    deviation = col("log_return") - col("median")
    median_abs_deviation = median(F.abs(deviation)).over(series_window())
    return (
        compute_log_returns(bars_df)
        .withColumns(
            {
                "returns": count("*").over(series_window()),
                "median": median("log_return").over(series_window()),
            }
        )
        .filter(col("returns") >= min_returns)
        .withColumn("score", try_divide(deviation, median_abs_deviation))
        .filter(F.abs("score") > threshold)
        .select(*BAR_KEY, "close", "previous_close", "log_return", "score")
    )


def detect_scale_breaks(
    bars_df: DataFrame, splits_df: DataFrame, window_size: int = 3
) -> DataFrame:
    """Detect persistent shifts in a ticker's price scale and match them to known splits.

    A break is a jump after which ``window_size`` closes all stay above or below the previous
    ``window_size`` closes by a factor of at least :data:`BREAK_RATIO`, which rules out bad ticks.
    A split that occurs after earlier bars have landed causes a break at the oldest reloaded bar.
    ``explained`` is true if such splits account for the jump to within a factor of 1.25.
    """
    before = preceding_bars_window(window_size)
    after = date_ordered_window().rowsBetween(0, window_size - 1)
    is_break = (
        F.min("close").over(before) >= BREAK_RATIO * F.max("close").over(after)
    ) | (F.min("close").over(after) >= BREAK_RATIO * F.max("close").over(before))
    has_full_windows = (bar_number() > window_size) & (
        count("*").over(after) == window_size
    )
    split_factors_df = with_split_factor(bars_df, splits_df, first_unadjusted_ex_date())
    residual = log_ratio("jump", "split_ratio")
    return (
        split_factors_df.withColumns(
            {
                "is_break": is_break & has_full_windows,
                "previous_close": lag_value("close"),
                "split_ratio": lag_value("split_factor") / col("split_factor"),
            }
        )
        .filter("is_break")
        .withColumn("jump", col("previous_close") / col("close"))
        .withColumn("explained", F.abs(residual) < math.log(1.25))
        .select(*BAR_KEY, "previous_close", "close", "jump", "split_ratio", "explained")
    )
