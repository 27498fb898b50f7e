"""Temporal lookups: as-of joins and scalable lag/lead."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, lag, last, lead, lit, max_by, min_by, struct

from quotemill.functions.days import floor_minutes


def as_of_join(daily_df: DataFrame, changes: DataFrame, output_col: str) -> DataFrame:
    """Add struct ``output_col``: the ticker's latest change on or before each date, or null.

    Both sides must be unique on ``ticker`` and ``date``. They are unioned and forward-filled per
    ticker, so window size is bounded by the number of dates and each row of ``daily_df`` matches
    at most one change.
    """
    value_cols = [
        column for column in changes.columns if column not in ("ticker", "date")
    ]
    change_structs = changes.select(
        "ticker", "date", struct(*value_cols).alias(output_col)
    )
    changes_first_window = Window.partitionBy("ticker").orderBy("date", "is_day")
    latest_change = last(output_col, ignorenulls=True).over(
        changes_first_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        daily_df.withColumn("is_day", lit(True))
        .unionByName(
            change_structs.withColumn("is_day", lit(False)), allowMissingColumns=True
        )
        .withColumn(output_col, latest_change)
        .filter("is_day")
        .drop("is_day")
    )


def with_adjacent_value(
    events: DataFrame,
    time_col: str,
    value: Column,
    output_col: str,
    later: bool = False,
) -> DataFrame:
    """Add ``output_col``: ``value`` from the ticker's previous event, or the next if ``later``.

    Equivalent to ``lag`` or ``lead``, but scales to any number of events per ticker. ``value`` must
    be non-null and timestamps must be distinct within a ticker. Each one-minute bucket is its own
    window partition, and only one row per bucket is needed to carry values across boundaries.
    """
    offset_fn, boundary_agg = (lead, min_by) if later else (lag, max_by)
    bucket_keys = ["ticker", "minute"]
    bucketed_events = events.withColumn("minute", floor_minutes(time_col, 1))
    boundary_values = (
        bucketed_events.groupBy(*bucket_keys)
        .agg(boundary_agg(value, time_col).alias("bridge"))
        .withColumn(
            "bridge",
            offset_fn("bridge").over(Window.partitionBy("ticker").orderBy("minute")),
        )
    )
    adjacent_in_bucket = offset_fn(value).over(
        Window.partitionBy(*bucket_keys).orderBy(time_col)
    )
    return bucketed_events.join(boundary_values, bucket_keys).select(
        *events.columns, coalesce(adjacent_in_bucket, "bridge").alias(output_col)
    )
