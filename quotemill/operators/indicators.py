"""Build the fact table: cleaned bars with daily returns, moving averages and volatility."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, bool_or, col, lag, lit, stddev_samp, struct, when

from quotemill.functions.series import trailing_bars_window, lag_value, relative_change
from quotemill.operators.bars import BAR_KEY, append_source_column, fill_gaps_from_feeds
from quotemill.schemas import FACT_COLUMNS, INDICATOR_COLUMNS

SHORT_WINDOW_BARS = 7
LONG_WINDOW_BARS = 30

# A close affects the next bar's return, which in turn affects the volatility of 29 further bars.
INDICATOR_LOOKBACK_BARS = LONG_WINDOW_BARS


def moving_average(num_bars: int) -> Column:
    """Return the mean close over the last ``num_bars`` bars, or fewer at the start of a series."""
    return avg("close").over(trailing_bars_window(num_bars))


def with_indicators(bars: DataFrame) -> DataFrame:
    """Add ``daily_return``, ``ma_7``, ``ma_30`` and ``volatility_30d``.

    Window frames count bars, not calendar days. Volatility is the sample standard deviation of the
    returns in the long window. It is not annualised and is null before a ticker's third bar.
    """
    return bars.withColumns(
        {
            "daily_return": relative_change("close", lag_value("close")),
            "ma_7": moving_average(SHORT_WINDOW_BARS),
            "ma_30": moving_average(LONG_WINDOW_BARS),
        }
    ).withColumn(
        "volatility_30d",
        stddev_samp("daily_return").over(trailing_bars_window(LONG_WINDOW_BARS)),
    )


def build_facts(
    raw: DataFrame,
    feed_bars: DataFrame | None = None,
    crowded: Collection[str] | None = None,
) -> DataFrame:
    """Build fact table rows from any set of landed rows and optional bars from other providers.

    Passing the skewed tickers as ``crowded`` saves a shuffle and does not change the result.
    """
    bars = fill_gaps_from_feeds(raw, feed_bars, crowded).drop("ingestion_date")
    return with_indicators(bars).select(*append_source_column(FACT_COLUMNS, bars))


def is_affected_by(is_changed: Column) -> Column:
    """Return true for a changed bar and for every later bar whose indicators depend on it."""
    return bool_or(is_changed).over(trailing_bars_window(INDICATOR_LOOKBACK_BARS + 1))


def classify_rolled_back_facts(
    old_facts: DataFrame, current_facts: DataFrame
) -> DataFrame:
    """Classify each old fact as ``removed``, ``reverted`` (to a different close) or ``kept``.

    The result includes each bar's current close and indicators.
    """
    old_df = old_facts.select(
        struct(*BAR_KEY).alias("bar"), col("close").alias("old_close")
    )
    current_df = current_facts.select(
        struct(*BAR_KEY).alias("bar"), "close", *INDICATOR_COLUMNS
    )
    change_type = (
        when(col("close").isNull(), "removed")
        .when(col("close") != col("old_close"), "reverted")
        .otherwise("kept")
    )
    return old_df.join(current_df, "bar", "left").select(
        "bar.*",
        change_type.alias("change_type"),
        "old_close",
        "close",
        *INDICATOR_COLUMNS
    )


def find_changed_facts(old_facts: DataFrame, current_facts: DataFrame) -> DataFrame:
    """Return current facts that were ``added``, ``revised`` or ``affected`` by an earlier change.

    Both snapshots are unioned and sorted per ticker, with each old row directly before its current
    version, so the comparison and the lookback window share one shuffle.
    """
    version_window = Window.partitionBy("ticker").orderBy("date", "is_current")
    previous_row = lag(struct("date", "close")).over(version_window)
    is_same_bar = col("before.date").eqNullSafe(col("date"))
    comparison_df = (
        current_facts.withColumn("is_current", lit(True))
        .unionByName(
            old_facts.select(*BAR_KEY, "close", lit(False).alias("is_current")),
            allowMissingColumns=True,
        )
        .withColumn("before", previous_row)
        .filter("is_current")
        .withColumn("old_close", when(is_same_bar, col("before.close")))
    )
    is_changed = ~col("close").eqNullSafe(col("old_close"))
    change_type = (
        when(col("old_close").isNull(), "added")
        .when(is_changed, "revised")
        .when(is_affected_by(is_changed), "affected")
    )
    return comparison_df.select(
        *BAR_KEY,
        change_type.alias("change_type"),
        "old_close",
        "close",
        *INDICATOR_COLUMNS
    ).filter(col("change_type").isNotNull())
