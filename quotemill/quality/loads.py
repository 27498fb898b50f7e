"""Load audits: batch statistics, arrival delays, freshness, revisions and reconciliation."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lag,
    lit,
    struct,
    when,
)

from quotemill.functions.series import relative_change, series_window
from quotemill.functions.values import is_not_null_or_nan, zero_if_null
from quotemill.operators.bars import (
    BAR_KEY,
    drop_missing_close,
    drop_missing_date_or_close,
)
from quotemill.operators.ingest import get_ticker_classes
from quotemill.operators.totals import aggregate_with_totals
from quotemill.schemas import INCREMENTAL

# Maximum relative difference between a stored close and the provider's before it counts as drift.
DRIFT_TOLERANCE = 0.001


def batch_audit(raw_df: DataFrame) -> DataFrame:
    """Return counts per batch and asset class, per batch, and overall, before any cleaning.

    Rows are pre-aggregated by ticker, so the three grouping sets expand only those aggregates
    rather than the raw rows.
    """
    group_cols = ["load_kind", "ingestion_date", "asset_class"]
    ticker_stats_df = raw_df.groupBy(*group_cols, "ticker").agg(
        count("*").alias("row_count"),
        count_if(~is_not_null_or_nan("close")).alias("rows_without_close"),
        count_if(col("date").isNull()).alias("rows_without_date"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return aggregate_with_totals(
        ticker_stats_df,
        [group_cols, group_cols[:2]],
        zero_if_null(F.sum("row_count")).alias("row_count"),
        count_distinct("ticker").alias("tickers"),
        zero_if_null(F.sum("rows_without_close")).alias("rows_without_close"),
        zero_if_null(F.sum("rows_without_date")).alias("rows_without_date"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def find_price_revisions(raw_df: DataFrame) -> DataFrame:
    """Return each change in a bar's close relative to the previous load that had a close for it."""
    closes_df = (
        drop_missing_date_or_close(raw_df)
        .groupBy(*BAR_KEY, "ingestion_date")
        .agg(F.max("close").alias("new_close"))
    )
    ingestion_window = Window.partitionBy(*BAR_KEY).orderBy("ingestion_date")
    return (
        closes_df.select(
            *BAR_KEY,
            "ingestion_date",
            lag("ingestion_date")
            .over(ingestion_window)
            .alias("previous_ingestion_date"),
            lag("new_close").over(ingestion_window).alias("old_close"),
            "new_close",
        )
        .filter(col("old_close") != col("new_close"))
        .withColumn("relative_change", relative_change("new_close", "old_close"))
    )


def arrival_delays(raw_df: DataFrame, since: date) -> DataFrame:
    """Return the arrival delay distribution in days per asset class, for bars from ``since`` on."""
    delay = datediff("ingestion_date", "date")
    bar_delays_df = (
        drop_missing_close(raw_df)
        .filter(col("date") >= since)
        .groupBy(*BAR_KEY)
        .agg(
            F.max(struct(-delay, "asset_class")).asset_class.alias("asset_class"),
            F.min(delay).alias("delay_days"),
            bool_or(col("load_kind") == INCREMENTAL).alias("in_daily_load"),
        )
    )
    class_window = Window.partitionBy("asset_class")
    cumulative_bars = F.sum("bars").over(class_window.orderBy("delay_days"))
    return (
        bar_delays_df.groupBy("asset_class", "delay_days")
        .agg(
            count("*").alias("bars"),
            count_if(~col("in_daily_load")).alias("backfill_only"),
        )
        .withColumn(
            "cumulative_share", cumulative_bars / F.sum("bars").over(class_window)
        )
    )


def ticker_freshness(
    raw_df: DataFrame, universe_df: DataFrame, run_date: date, lookback_days: int
) -> DataFrame:
    """Return the age of the latest bar for each ticker in the universe.

    ``status`` is ``fresh``, ``stale``, or ``never`` if no bar has landed.
    """
    latest_df = (
        drop_missing_close(raw_df)
        .filter(col("date") < run_date)
        .groupBy("ticker")
        .agg(
            F.max("date").alias("last_date"),
            F.max("ingestion_date").alias("last_ingestion_date"),
        )
    )
    age = datediff(lit(run_date), "last_date")
    status = (
        when(age.isNull(), "never")
        .when(age > lookback_days, "stale")
        .otherwise("fresh")
    )
    return (
        get_ticker_classes(universe_df)
        .join(latest_df, "ticker", "left")
        .withColumns({"age_days": age, "status": status})
    )


def reconcile(stored_df: DataFrame, provider_df: DataFrame) -> DataFrame:
    """Return the days on which the stored bars differ from the provider's current adjusted bars.

    Each ticker is compared only over the date range that the provider returns for it.
    """
    closes_df = (
        drop_missing_close(provider_df)
        .groupBy(*BAR_KEY)
        .agg(F.max("close").alias("provider_close"))
    )
    joined_df = stored_df.withColumnRenamed("close", "stored_close").join(
        closes_df, list(BAR_KEY), "full"
    )
    stored_close = col("stored_close")
    provider_close = col("provider_close")
    provider_date = when(provider_close.isNotNull(), col("date"))
    in_range = col("date").between(
        F.min(provider_date).over(series_window()),
        F.max(provider_date).over(series_window()),
    )
    status = (
        when(stored_close.isNull(), "not_landed")
        .when(provider_close.isNull(), "not_served")
        .when(
            F.abs(stored_close - provider_close)
            > DRIFT_TOLERANCE * F.abs(provider_close),
            "differs",
        )
    )
    return joined_df.select(
        *BAR_KEY, when(in_range, status).alias("status"), stored_close, provider_close
    ).filter(col("status").isNotNull())
