"""Checks on the live intraday feed: delivery metrics and price accuracy for each source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from quotemill.functions.series import relative_change
from quotemill.operators import intraday
from quotemill.operators.bars import BAR_KEY

CLOSE_TOLERANCE = 0.01


def compute_feed_health(feed_df: DataFrame) -> DataFrame:
    """Compute bar, revision and redelivery counts and latency per source and day.

    Latency is measured from a bar's start time to the arrival of its first version.
    """
    bar_stats_df = (
        feed_df.filter(col("bar_time").isNotNull())
        .groupBy("source", "date", "ticker", "bar_time")
        .agg(
            count("*").alias("rows"),
            count_distinct("bar_id").alias("versions"),
            (F.min("received_at") - col("bar_time")).alias("delay"),
            bool_and(col("close").isNull()).alias("is_empty"),
        )
    )
    delay_seconds = col("delay").cast("bigint")
    return bar_stats_df.groupBy("source", "date").agg(
        count_distinct("ticker").alias("tickers"),
        count("*").alias("bars"),
        F.sum(col("versions") - 1).alias("revisions"),
        F.sum(col("rows") - col("versions")).alias("redeliveries"),
        count_if("is_empty").alias("bars_without_close"),
        count_if(col("delay") > lit(intraday.LATENESS_THRESHOLD)).alias("late_bars"),
        avg(delay_seconds).alias("mean_delay_seconds"),
        F.max(delay_seconds).alias("max_delay_seconds"),
    )


def reconcile_live_with_landed(feed_df: DataFrame, bars_df: DataFrame) -> DataFrame:
    """Compare each source's last price of the day with the landed daily close.

    ``status`` is ``agrees`` if they are within 1%, ``differs`` if not, or ``not_landed`` if the
    daily bar is missing.
    """
    live_df = intraday.daily_bars(feed_df).select(
        "ticker", "source", "date", "bars", col("close").alias("live_close")
    )
    landed_df = bars_df.select(*BAR_KEY, col("close").alias("landed_close"))
    difference = relative_change("live_close", "landed_close")
    status = (
        when(col("landed_close").isNull(), "not_landed")
        .when(F.abs(difference) <= CLOSE_TOLERANCE, "agrees")
        .otherwise("differs")
    )
    return live_df.join(landed_df, list(BAR_KEY), "left").select(
        *live_df.columns,
        "landed_close",
        difference.alias("difference"),
        status.alias("status")
    )
