"""Batch transformations on intraday bars, which the streaming jobs apply per hour."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    lit,
    min_by,
    struct,
    unix_date,
    when,
)

from quotemill.functions.days import floor_minutes, to_day
from quotemill.functions.series import ohlcv_aggregates
from quotemill.functions.values import number, zero_if_null, positive_or_null
from quotemill.operators.ranking import first_per_group
from quotemill.schemas import INTRADAY_BARS, VALUE_COLUMNS

DATED_FEED_SCHEMA = f"{INTRADAY_BARS}, date date"

LATENESS_THRESHOLD = timedelta(hours=1)
WINDOW_MINUTES = 60
SLIDE_MINUTES = 15
SESSION_GAP_MINUTES = 30
DIVERGENCE_TOLERANCE = 0.01
AGREED = "agreed"

_EPOCH_DATE = date(1970, 1, 1)


def normalize_feed(feed: DataFrame) -> DataFrame:
    """Replace NaN with null and add ``date``, the UTC date of each bar."""
    numeric_casts = {name: number(name) for name in VALUE_COLUMNS}
    return feed.withColumns(numeric_casts).withColumn("date", to_day("bar_time"))


def epoch_hour(time_col: str) -> Column:
    """Convert a UTC timestamp column to hours since the Unix epoch."""
    return unix_date(to_day(time_col)) * 24 + F.hour(time_col)


def epoch_hour_to_date(hour: int) -> date:
    """Return the date of an :func:`epoch_hour` value."""
    return _EPOCH_DATE + timedelta(hour // 24)


def date_to_epoch_hours(day: date) -> range:
    """Return the :func:`epoch_hour` value of each hour in a day."""
    return range((day - _EPOCH_DATE).days * 24, ((day - _EPOCH_DATE).days + 1) * 24)


def latest_version_order() -> list[Column]:
    """Return the sort order that puts the latest version of a bar first."""
    return [desc("received_at"), desc("bar_id")]


def get_latest_bars(feed: DataFrame) -> DataFrame:
    """Return the latest version that has a close for each ticker, source and bar time."""
    valid_bars = feed.dropna(subset=["bar_time", "close"])
    return first_per_group(
        valid_bars, ["ticker", "source", "bar_time"], latest_version_order()
    )


def daily_bars(feed: DataFrame) -> DataFrame:
    """Aggregate the feed into OHLCV bars per ticker, source and date."""
    return (
        get_latest_bars(feed)
        .groupBy("ticker", "source", "date")
        .agg(*ohlcv_aggregates("bar_time"))
    )


def aggregate_hourly_bars(feed: DataFrame) -> DataFrame:
    """Aggregate the feed into OHLCV bars per ticker, source and ``hour``."""
    return (
        get_latest_bars(feed)
        .groupBy("ticker", "source", "date", "hour")
        .agg(*ohlcv_aggregates("bar_time"))
    )


def roll_up_hourly_to_daily(hourly_df: DataFrame) -> DataFrame:
    """Roll up the output of :func:`aggregate_hourly_bars` to match :func:`daily_bars`."""
    return hourly_df.groupBy("ticker", "source", "date").agg(
        *ohlcv_aggregates("hour", parts="bars")
    )


def sliding_volume(feed: DataFrame) -> DataFrame:
    """Compute volume and VWAP per ticker over a one-hour window that slides every 15 minutes."""
    window = F.window(
        "bar_time", f"{WINDOW_MINUTES} minutes", f"{SLIDE_MINUTES} minutes"
    )
    volume = positive_or_null("volume")
    return (
        get_latest_bars(feed)
        .groupBy("ticker", window.start.alias("window_start"))
        .agg(
            count("*").alias("bars"),
            zero_if_null(F.sum(volume)).alias("volume"),
            (F.sum(col("close") * volume) / F.sum(volume)).alias("vwap"),
        )
        .withColumn("hour", epoch_hour("window_start"))
    )


def _merge_adjacent_spans(spans: DataFrame, *partition_cols: str) -> DataFrame:
    """Merge non-overlapping time spans that are at most ``SESSION_GAP_MINUTES`` apart."""
    keys = ["ticker", "source", *partition_cols]
    window = Window.partitionBy(*keys).orderBy("first_bar_time")
    gap = col("pause")
    is_session_start = gap.isNull() | (
        gap > lit(timedelta(minutes=SESSION_GAP_MINUTES))
    )
    return (
        spans.withColumn(
            "pause", col("first_bar_time") - lag("last_bar_time").over(window)
        )
        .withColumn("session", count_if(is_session_start).over(window))
        .groupBy(*keys, "session")
        .agg(
            F.min("first_bar_time").alias("first_bar_time"),
            F.max("last_bar_time").alias("last_bar_time"),
            F.sum("bars").alias("bars"),
            min_by(gap.cast("bigint"), "first_bar_time").alias("pause_seconds"),
        )
        .drop("session")
    )


def hourly_sessions(feed: DataFrame) -> DataFrame:
    """Sessionize the bars of each ticker and source, splitting sessions at ``hour`` boundaries.

    A time bucket as long as the session gap cannot contain a session break, so bars are
    pre-aggregated per bucket before any window function runs.
    """
    buckets = (
        feed.filter(col("bar_time").isNotNull())
        .groupBy(
            "ticker", "source", "hour", floor_minutes("bar_time", SESSION_GAP_MINUTES)
        )
        .agg(
            F.min("bar_time").alias("first_bar_time"),
            F.max("bar_time").alias("last_bar_time"),
            count_distinct("bar_time").alias("bars"),
        )
    )
    return _merge_adjacent_spans(buckets, "hour").drop("pause_seconds")


def merge_hourly_sessions(hourly_df: DataFrame) -> DataFrame:
    """Merge sessions across hour boundaries and add the gap before each as ``pause_seconds``."""
    return _merge_adjacent_spans(hourly_df)


def compared_sources(
    feed: DataFrame, first: str = "feed_a", second: str = "feed_b"
) -> DataFrame:
    """Reconcile two sources, marking each bar ``only_a``, ``only_b``, ``diverged`` or ``agreed``."""
    close_a = col("close_a")
    close_b = col("close_b")
    status = (
        when(close_b.isNull(), "only_a")
        .when(close_a.isNull(), "only_b")
        .when(
            F.abs(close_a - close_b) > DIVERGENCE_TOLERANCE * F.abs(close_a), "diverged"
        )
        .otherwise(AGREED)
    )

    def latest_close(source: str) -> Column:
        version = struct("received_at", "bar_id", "close")
        return F.max(when(col("source") == source, version)).close

    return (
        feed.dropna(subset=["bar_time", "close"])
        .filter(col("source").isin(first, second))
        .groupBy("ticker", "bar_time", "hour")
        .agg(
            latest_close(first).alias("close_a"), latest_close(second).alias("close_b")
        )
        .select("ticker", "bar_time", status.alias("status"), close_a, close_b, "hour")
    )
