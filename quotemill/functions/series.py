"""Window specs, returns and statistics for per-ticker time series.

The windows expect deduplicated bars. With at most one row per ticker and day, partition size is
bounded by the date range, and all windows in a query share one shuffle and one sort.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    lag,
    lead,
    log,
    max_by,
    min_by,
    row_number,
    stddev_pop,
    trunc,
    try_divide,
    unix_date,
    when,
)

from quotemill.functions.values import as_column


def series_window(key: str = "ticker") -> WindowSpec:
    """Return an unordered window partitioned by ``key``."""
    return Window.partitionBy(key)


def date_ordered_window(key: str = "ticker") -> WindowSpec:
    """Return a window partitioned by ``key`` and ordered by date, nulls first."""
    return series_window(key).orderBy("date")


def expanding_window(key: str = "ticker") -> WindowSpec:
    """Return a window over the current bar and all preceding bars."""
    return date_ordered_window(key).rowsBetween(Window.unboundedPreceding, 0)


def trailing_bars_window(num_bars: int) -> WindowSpec:
    """Return a window of up to ``num_bars`` bars ending at the current one, ignoring date gaps."""
    return date_ordered_window().rowsBetween(1 - num_bars, 0)


def preceding_bars_window(num_bars: int) -> WindowSpec:
    """Return a window of up to ``num_bars`` preceding bars, excluding the current one."""
    return date_ordered_window().rowsBetween(-num_bars, -1)


def trailing_days_window(num_days: int) -> WindowSpec:
    """Return a window of ``num_days`` calendar days ending on the current bar's date."""
    return series_window().orderBy(unix_date("date")).rangeBetween(1 - num_days, 0)


def bar_number() -> Column:
    """Return the bar's 1-based row number within its series."""
    return row_number().over(date_ordered_window())


def lag_value(column: Column | str, key: str = "ticker") -> Column:
    """Return the value from the previous bar, regardless of any date gap."""
    return lag(column).over(date_ordered_window(key))


def lead_value(column: Column | str) -> Column:
    """Return the value from the next bar."""
    return lead(column).over(date_ordered_window())


def is_last_bar_of_period(period: str) -> Column:
    """Flag a ticker's last bar in each calendar ``period`` (e.g. ``month``), even a partial one."""
    return ~trunc("date", period).eqNullSafe(trunc(lead_value("date"), period))


def relative_change(new: Column | str, old: Column | str) -> Column:
    """Return ``(new - old) / old``, or null if ``old`` is null or 0."""
    return try_divide(as_column(new) - as_column(old), old)


def log_ratio(new: Column | str, old: Column | str) -> Column:
    """Return ``ln(new / old)``, or null if the ratio is not positive."""
    return log(try_divide(new, old))


def varies(column: Column | str) -> Column:
    """Aggregate: return true if the values are not all equal. Exact, unlike a variance check."""
    return F.min(column) < F.max(column)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Aggregate: Pearson correlation. Null if an input is constant, where ``F.corr`` can fail."""
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(varies(x) & varies(y), try_divide(covar_pop(x, y), stddev_product))


def ohlcv_aggregates(time_col: str, parts: str | None = None) -> list[Column]:
    """Return aggregates that roll bars up into one OHLCV bar, ignoring nulls per column.

    For pre-aggregated input, ``parts`` names the column holding each row's bar count.
    """
    return [
        min_by("open", when(col("open").isNotNull(), col(time_col))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", time_col).alias("close"),
        F.sum(col("volume").cast("double")).alias("volume"),
        (F.sum(parts) if parts else count("*")).cast("int").alias("bars"),
    ]
