"""Named query entry points for the market analytics reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.analytics import (
    activity,
    comovement,
    indices,
    market,
    neighbours,
    performance,
    risk,
    sectors,
    technical,
    trading,
)
from quotemill.analytics.vectors import Period
from quotemill.defaults import BENCHMARK, REPORT_DATE
from quotemill.operators.intraday import normalize_feed
from quotemill.sources.datasets import (
    DataSource,
    read_daily_bars,
    read_priced_bars,
    read_table,
)
from quotemill.sources.tables import Warehouse


def _read_asset_dimension(spark: SparkSession, data: DataSource) -> DataFrame:
    return read_table(spark, data, "ref_assets")


def _load_sector_returns(spark: SparkSession, data: DataSource) -> DataFrame:
    return sectors.sector_returns(
        read_priced_bars(spark, data), _read_asset_dimension(spark, data)
    )


def calendar_window_indicators(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute moving averages and volatility over calendar-day windows rather than bar counts."""
    return technical.calendar_indicators(read_daily_bars(spark, data))


def ma_crossovers(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find the days on which the 7-bar moving average crosses the 30-bar moving average."""
    return technical.crossovers(read_priced_bars(spark, data))


def crossover_strategy_returns(spark: SparkSession, data: DataSource) -> DataFrame:
    """Backtest the moving average crossover strategy against buy-and-hold."""
    return technical.crossover_strategy(read_priced_bars(spark, data))


def bollinger_bands(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute 20-bar Bollinger Bands and the position of each close relative to them."""
    return technical.bollinger_bands(read_priced_bars(spark, data))


def ema_macd(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute exponential moving averages and the MACD over each asset's full history."""
    return technical.macd(read_priced_bars(spark, data))


def rsi_and_atr(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the 14-bar relative strength index and average true range."""
    return technical.rsi_and_atr(read_priced_bars(spark, data, "high", "low"))


def volume_indicators(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute VWAP, relative volume and on-balance volume for every bar."""
    return technical.volume_indicators(read_priced_bars(spark, data, "volume"))


def new_highs_lows(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find the days on which an asset closed at a new one-year high or low."""
    return technical.find_new_highs_lows(read_priced_bars(spark, data))


def resample_bars(spark: SparkSession, data: DataSource) -> DataFrame:
    """Resample daily bars to weekly and monthly OHLCV bars."""
    return performance.resample(
        read_daily_bars(spark, data, "open", "high", "low", "volume")
    )


def latest_snapshot(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each asset's name, latest price and price change, and one-year range."""
    bars = read_daily_bars(spark, data, "volume", "asset_class")
    return performance.latest_snapshot(bars, _read_asset_dimension(spark, data))


def trailing_returns(
    spark: SparkSession, data: DataSource, report_date: date = REPORT_DATE
) -> DataFrame:
    """Rank all assets by their return over the trailing week, month, quarter and year."""
    return performance.trailing_returns(read_priced_bars(spark, data), report_date)


def monthly_return_grid(spark: SparkSession, data: DataSource) -> DataFrame:
    """Pivot each asset's monthly returns into a year-by-month table."""
    return performance.monthly_return_grid(read_priced_bars(spark, data))


def price_trend_fit(spark: SparkSession, data: DataSource) -> DataFrame:
    """Fit a growth trend per asset and year and report its goodness of fit."""
    return performance.yearly_trend(read_priced_bars(spark, data))


def momentum_deciles(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the next-month return of each six-month momentum decile."""
    return performance.momentum_deciles(read_priced_bars(spark, data))


def action_event_returns(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute returns around splits and dividends to expose incorrect price adjustments."""
    actions = read_table(spark, data, "corporate_actions")
    return performance.event_returns(read_priced_bars(spark, data), actions)


def max_drawdown(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute each asset's maximum drawdown and its recovery date, if any."""
    return risk.max_drawdown(read_priced_bars(spark, data))


def drawdown_episodes(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find every drawdown of 20% or more and its time to recovery."""
    return risk.drawdown_episodes(read_priced_bars(spark, data))


def risk_return_summary(spark: SparkSession, data: DataSource) -> DataFrame:
    """Summarise risk and return per asset and year."""
    return risk.yearly_risk_and_return(read_priced_bars(spark, data))


def rolling_value_at_risk(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute daily 95% value at risk (VaR) and expected shortfall, and flag VaR breaches."""
    return risk.value_at_risk(read_priced_bars(spark, data))


def value_at_risk_backtest(spark: SparkSession, data: DataSource) -> DataFrame:
    """Test whether each asset's VaR breach rate is consistent with the expected rate."""
    bars = read_priced_bars(spark, data)
    return risk.value_at_risk_backtest(
        rolling_value_at_risk(spark, data), bars.select("ticker")
    )


def range_volatility(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute monthly range-based volatility alongside close-to-close volatility."""
    return trading.range_volatility(
        read_priced_bars(spark, data, "open", "high", "low")
    )


def realized_volatility(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute daily realized volatility from the intraday feed."""
    return trading.realized_volatility(
        normalize_feed(read_table(spark, data, "intraday_bars"))
    )


def liquidity_profile(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute each asset's monthly turnover, price impact and fraction of days without trading."""
    return trading.liquidity(read_priced_bars(spark, data, "volume"))


def dividend_yields(
    spark: SparkSession, data: DataSource, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute the trailing one-year dividend yield from split-adjusted dividends and closes."""
    actions = read_table(spark, data, "corporate_actions")
    bars = read_priced_bars(spark, data, "ingestion_date")
    return trading.dividend_yields(bars, actions, report_date)


def benchmark_beta(
    spark: SparkSession, data: DataSource, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute each asset's beta against the benchmark."""
    return risk.benchmark_beta(read_priced_bars(spark, data), benchmark)


def rolling_benchmark_correlation(
    spark: SparkSession, data: DataSource, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute each asset's rolling correlation with the benchmark."""
    return risk.rolling_correlation(read_priced_bars(spark, data), benchmark)


def risk_level_check(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compare each asset's volatility with the median for its assigned risk level."""
    return risk.risk_level_check(
        read_priced_bars(spark, data), _read_asset_dimension(spark, data)
    )


def crypto_dashboard_daily(spark: SparkSession, data: DataSource) -> DataFrame:
    """Aggregate daily asset count, volume, turnover and typical return per crypto sub-class."""
    bars = read_priced_bars(spark, data, "volume", "asset_class")
    return market.dashboard_daily(bars, _read_asset_dimension(spark, data), "crypto")


def weekday_profile(spark: SparkSession, data: DataSource) -> DataFrame:
    """Aggregate returns and volume by weekday for each crypto sub-class."""
    bars = read_priced_bars(spark, data, "volume", "asset_class")
    return market.weekday_profile(bars, _read_asset_dimension(spark, data), "crypto")


def top_movers(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the top five gainers and losers per day and asset class."""
    return market.top_movers(read_priced_bars(spark, data, "asset_class"))


def market_breadth(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count advancers, decliners and assets above their 30-bar average per asset class and day."""
    return market.breadth(read_priced_bars(spark, data, "asset_class"))


def turnover_rollup(spark: SparkSession, data: DataSource) -> DataFrame:
    """Roll up turnover by asset class, sector and month, with subtotals."""
    bars = read_priced_bars(spark, data, "volume", "asset_class")
    return market.turnover_rollup(bars, _read_asset_dimension(spark, data))


def turnover_concentration(spark: SparkSession, data: DataSource) -> DataFrame:
    """Measure how concentrated each asset class's monthly turnover is in its top assets."""
    return market.turnover_concentration(
        read_priced_bars(spark, data, "volume", "asset_class")
    )


def approx_return_quantiles(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute approximate tail quantiles and median of daily returns per asset class and year."""
    return market.return_percentiles(read_priced_bars(spark, data, "asset_class"))


def approx_active_tickers(spark: SparkSession, data: DataSource) -> DataFrame:
    """Write monthly summaries and use them to estimate active ticker counts per month and year."""
    summaries = Warehouse.scratch(spark).table("ticker_summaries")
    activity.update_summaries(read_table(spark, data, "raw_prices"), summaries)
    return activity.active_tickers(summaries.read())


def listing_changes(
    spark: SparkSession, data: DataSource, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count listings and delistings per asset class and month."""
    return indices.listing_changes(
        read_priced_bars(spark, data, "asset_class"), report_date
    )


def leader_index(spark: SparkSession, data: DataSource) -> DataFrame:
    """Build an index of the 20 most traded assets per asset class, reconstituted monthly."""
    return indices.leader_index(read_priced_bars(spark, data, "volume", "asset_class"))


def sector_index(spark: SparkSession, data: DataSource) -> DataFrame:
    """Build an equal-weighted, chain-linked price index for each sector."""
    return sectors.sector_index(_load_sector_returns(spark, data))


def sector_correlations(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute pairwise correlations of sector returns."""
    return sectors.sector_correlations(_load_sector_returns(spark, data))


def sector_risk_parity(
    spark: SparkSession, data: DataSource, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute the portfolio weights that give every sector an equal risk contribution."""
    bars = read_priced_bars(spark, data)
    period = Period.year_through(report_date)
    return sectors.risk_parity(bars, _read_asset_dimension(spark, data), period)


def leader_correlations(
    spark: SparkSession, data: DataSource, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute the correlation matrix of the 200 most traded assets."""
    bars = read_priced_bars(spark, data, "volume")
    period = Period.year_through(report_date)
    return comovement.leader_correlations(bars, period)


def correlation_clusters(
    spark: SparkSession, data: DataSource, report_date: date = REPORT_DATE
) -> DataFrame:
    """Cluster highly correlated assets within each sector to reveal concentration risk."""
    bars = read_priced_bars(spark, data)
    period = Period.year_through(report_date)
    return comovement.correlation_clusters(
        bars, _read_asset_dimension(spark, data), period
    )


def market_factor_loadings(
    spark: SparkSession, data: DataSource, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute each asset's loading on the dominant common factor of returns."""
    bars = read_priced_bars(spark, data)
    period = Period.year_through(report_date)
    return comovement.market_factor_loadings(bars, period)


def similar_assets(
    spark: SparkSession, data: DataSource, report_date: date = REPORT_DATE
) -> DataFrame:
    """Find each asset's five nearest neighbours by return similarity."""
    bars = read_priced_bars(spark, data)
    period = Period.year_through(report_date)
    return neighbours.similar_assets(bars, period)
