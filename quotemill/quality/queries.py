"""Data quality reports exposed as named queries."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from quotemill.defaults import FIRST_DAILY_LOAD, HISTORY_START, LOOKBACK_DAYS, RUN_DATE
from quotemill.operators import ingest
from quotemill.operators.intraday import normalize_feed
from quotemill.operators.symbols import get_valid_corporate_actions
from quotemill.quality import adjustments, live, loads, series, symbols
from quotemill.sources.datasets import (
    DataSource,
    read_daily_bars,
    read_priced_bars,
    read_table,
)


def _read_raw_prices(spark: SparkSession, data: DataSource) -> DataFrame:
    return read_table(spark, data, "raw_prices")


def skipped_tickers(
    spark: SparkSession, data: DataSource, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the tickers that the daily load skips, with the reason for each."""
    provider_df = read_table(spark, data, "provider_bars")
    bars_df = ingest.prepare_adjusted_bars(
        provider_df, run_date - timedelta(LOOKBACK_DAYS), run_date
    )
    universe_df = read_table(spark, data, "asset_universe")
    return ingest.skipped(ingest.screen_tickers(bars_df, universe_df))


def batch_audit(spark: SparkSession, data: DataSource) -> DataFrame:
    """Summarize each landed batch, per asset class and in total."""
    return loads.batch_audit(_read_raw_prices(spark, data))


def price_revisions(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return every change to a close between consecutive loads."""
    return loads.find_price_revisions(_read_raw_prices(spark, data))


def arrival_delays(spark: SparkSession, data: DataSource) -> DataFrame:
    """Report bar arrival delays, which show whether the lookback window is long enough."""
    return loads.arrival_delays(_read_raw_prices(spark, data), FIRST_DAILY_LOAD)


def ticker_freshness(
    spark: SparkSession, data: DataSource, run_date: date = RUN_DATE
) -> DataFrame:
    """Report the age of each listed ticker's latest bar, to detect dead feeds and delistings."""
    universe_df = read_table(spark, data, "asset_universe")
    return loads.ticker_freshness(
        _read_raw_prices(spark, data), universe_df, run_date, LOOKBACK_DAYS
    )


def reconcile_provider(
    spark: SparkSession, data: DataSource, run_date: date = RUN_DATE
) -> DataFrame:
    """Find closes that are missing from storage, missing at the provider, or mismatched."""
    provider_df = read_table(spark, data, "provider_bars")
    adjusted_df = ingest.prepare_adjusted_bars(provider_df, HISTORY_START, run_date)
    return loads.reconcile(read_daily_bars(spark, data), adjusted_df)


def calendar_gaps(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find ranges of trading days with no bar, excluding weekends and market holidays."""
    holidays_df = read_table(spark, data, "market_holidays")
    return series.calendar_gaps(
        read_daily_bars(spark, data, "asset_class"), holidays_df
    )


def fill_calendar_gaps(spark: SparkSession, data: DataSource) -> DataFrame:
    """Resample all assets to a daily calendar, forward-filling the close."""
    return series.fill_calendar(read_daily_bars(spark, data))


def stale_price_runs(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find runs of unchanged closes, which indicate a trading halt or a stale feed."""
    return series.find_stale_price_runs(read_daily_bars(spark, data))


def price_outliers(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find returns far outside a ticker's usual range, such as bad ticks and unadjusted splits."""
    return series.price_outliers(read_priced_bars(spark, data))


def price_scale_breaks(
    spark: SparkSession, data: DataSource, run_date: date = RUN_DATE
) -> DataFrame:
    """Find persistent shifts in price scale and flag those explained by a known split."""
    splits_df = get_valid_corporate_actions(
        read_table(spark, data, "corporate_actions"), "split", run_date
    )
    return series.detect_scale_breaks(
        read_priced_bars(spark, data, "ingestion_date"), splits_df
    )


def adjustment_check(
    spark: SparkSession, data: DataSource, run_date: date = RUN_DATE
) -> DataFrame:
    """Check the provider's adjusted closes against its reported splits and dividends."""
    provider_df = read_table(spark, data, "provider_bars")
    actions_df = read_table(spark, data, "corporate_actions")
    return adjustments.check_adjustments(provider_df, actions_df, run_date)


def live_feed_health(spark: SparkSession, data: DataSource) -> DataFrame:
    """Report daily completeness, latency and revision metrics for each live source."""
    return live.compute_feed_health(
        normalize_feed(read_table(spark, data, "intraday_bars"))
    )


def live_close_check(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compare each live source's last price of the day with the daily close that landed later."""
    feed_df = normalize_feed(read_table(spark, data, "intraday_bars"))
    return live.reconcile_live_with_landed(feed_df, read_priced_bars(spark, data))


def dimension_coverage(spark: SparkSession, data: DataSource) -> DataFrame:
    """Report missing, duplicate and conflicting tickers across universe, dimension and prices."""
    return symbols.dimension_coverage(
        read_table(spark, data, "asset_universe"),
        read_table(spark, data, "ref_assets"),
        _read_raw_prices(spark, data),
    )


def ticker_short_collisions(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find short tickers in the crypto mart that mix the prices of multiple assets."""
    return symbols.find_short_ticker_collisions(
        read_daily_bars(spark, data, "asset_class")
    )
