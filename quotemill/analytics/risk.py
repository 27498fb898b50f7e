"""Per-asset risk metrics: drawdown, volatility, value at risk (VaR) and benchmark exposure."""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    least,
    lit,
    log,
    lower,
    max_by,
    regr_intercept,
    regr_slope,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
    year,
)

from quotemill.functions.series import (
    correlation,
    lead_value,
    log_ratio,
    lag_value,
    expanding_window,
    varies,
    series_window,
)
from quotemill.functions.values import zero_if_null
from quotemill.operators.bars import BAR_KEY, compute_log_returns, with_returns
from quotemill.operators.dimension import with_attribute
from quotemill.operators.ranking import with_median_values
from quotemill.operators.recursions import apply_per_series
from quotemill.session import checkpoint

EXPECTED_BREACH_RATE = 0.05

# The 95th percentile of the chi-squared distribution with one degree of freedom.
_CHI_SQUARED_95 = 3.841


def _with_drawdown(bars: DataFrame) -> DataFrame:
    """Add ``drawdown``, the fractional decline of each close from its running maximum."""
    peak = F.max("close").over(expanding_window())
    return bars.withColumn("drawdown", (peak - col("close")) / peak)


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown with its peak, trough and recovery dates."""
    bar_date = col("date")
    drawdown = col("drawdown")
    trough_date = col("trough_date")
    is_max_drawdown = (drawdown > 0) & (
        drawdown == F.max(drawdown).over(series_window())
    )
    at_peak = drawdown == 0
    return (
        _with_drawdown(bars)
        .withColumn("is_worst", is_max_drawdown)
        .withColumn(
            "trough_date", F.min(when(col("is_worst"), bar_date)).over(series_window())
        )
        .groupBy("ticker")
        .agg(
            F.max(drawdown).alias("max_drawdown"),
            F.max(when(at_peak & (bar_date < trough_date), bar_date)).alias(
                "peak_date"
            ),
            F.max(trough_date).alias("trough_date"),
            F.min(when(at_peak & (bar_date > trough_date), bar_date)).alias(
                "recovery_date"
            ),
            max_by(drawdown, bar_date).alias("current_drawdown"),
        )
    )


def drawdown_episodes(bars: DataFrame, min_depth: float = 0.2) -> DataFrame:
    """Find drawdowns of at least ``min_depth``. Ongoing ones have a null ``recovery_date``."""
    drawdown = col("drawdown")
    peak_date = F.max(when(drawdown == 0, col("date"))).over(expanding_window())
    return (
        _with_drawdown(bars)
        .withColumns({"peak_date": peak_date, "next_date": lead_value("date")})
        .filter(drawdown > 0)
        .groupBy("ticker", "peak_date")
        .agg(
            F.max(drawdown).alias("depth"),
            F.min(struct(-drawdown, "date")).date.alias("trough_date"),
            max_by("next_date", "date").alias("recovery_date"),
            F.count("*").cast("int").alias("bars_below_peak"),
        )
        .filter(col("depth") >= min_depth)
    )


def yearly_risk_and_return(bars: DataFrame, min_returns: int = 20) -> DataFrame:
    """Compute summary statistics of daily returns per ticker and year, without annualising."""
    daily_return = col("daily_return")
    downside_return = least(daily_return, lit(0.0))
    sharpe_ratio = when(
        varies(daily_return), try_divide(avg(daily_return), stddev_samp(daily_return))
    )
    return (
        with_returns(bars)
        .filter(daily_return.isNotNull())
        .groupBy("ticker", year("date").alias("year"))
        .agg(
            F.count("*").cast("int").alias("return_count"),
            avg(daily_return).alias("mean_return"),
            stddev_samp(daily_return).alias("volatility"),
            sharpe_ratio.alias("sharpe_ratio"),
            sqrt(avg(downside_return * downside_return)).alias("downside_deviation"),
            F.min(daily_return).alias("worst_return"),
            F.max(daily_return).alias("best_return"),
        )
        .filter(col("return_count") >= min_returns)
    )


def _sliding_windows(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a view with one row per sliding window, or no rows if ``values`` is too short."""
    return (
        sliding_window_view(values, window_size)
        if len(values) >= window_size
        else np.empty((0, window_size))
    )


def value_at_risk(bars: DataFrame, frame: int = 250) -> DataFrame:
    """Compute historical 95% VaR and expected shortfall from each bar's prior ``frame`` returns."""
    tail_size = math.ceil(frame / 20)

    def estimate_tail_risk(close: np.ndarray) -> dict[str, np.ndarray]:
        returns = np.diff(close) / close[:-1]
        realized_returns = returns[frame:]
        tail = np.partition(
            _sliding_windows(returns[:-1], frame), tail_size - 1, axis=1
        )[:, :tail_size]
        cutoff = tail[:, -1]
        return {
            "daily_return": realized_returns,
            "var_95": 0.0 - cutoff,
            "expected_shortfall": 0.0 - np.minimum(tail.mean(axis=1), cutoff),
            "breach": realized_returns < cutoff,
        }

    output_schema = (
        "daily_return double, var_95 double, expected_shortfall double, breach boolean"
    )
    return apply_per_series(bars, estimate_tail_risk, ["close"], output_schema)


def value_at_risk_backtest(
    var_estimates: DataFrame, tickers: DataFrame, min_days: int = 100
) -> DataFrame:
    """Run Kupiec's test (1995) of whether each ticker's 95% VaR is breached on 5% of days.

    ``verdict`` is ``too_low`` or ``too_high`` when the likelihood ratio is significant at 5%. Any
    of the ``tickers`` with fewer than ``min_days`` estimates gets ``too_short`` and a null ratio.
    """
    days, breaches = col("days"), col("breaches")

    def log_likelihood_term(count: Column, expected_rate: float) -> Column:
        return zero_if_null(count * log(try_divide(count, days * expected_rate)))

    likelihood_ratio = 2 * (
        log_likelihood_term(breaches, EXPECTED_BREACH_RATE)
        + log_likelihood_term(days - breaches, 1 - EXPECTED_BREACH_RATE)
    )
    verdict = (
        when(days < min_days, "too_short")
        .when(likelihood_ratio <= _CHI_SQUARED_95, "fits")
        .when(breaches / days > EXPECTED_BREACH_RATE, "too_low")
        .otherwise("too_high")
    )
    return (
        var_estimates.unionByName(tickers, allowMissingColumns=True)
        .groupBy("ticker")
        .agg(F.count("breach").alias("days"), count_if("breach").alias("breaches"))
        .withColumns(
            {
                "likelihood_ratio": when(days >= min_days, likelihood_ratio),
                "verdict": verdict,
            }
        )
    )


def _align_benchmark_returns(bars: DataFrame, benchmark: str) -> DataFrame:
    """Compute ticker and benchmark log returns between the dates on which both have a bar.

    The benchmark series has at most one row per day, so it is always safe to broadcast.
    """
    is_benchmark = col("ticker") == benchmark
    benchmark_closes = bars.filter(is_benchmark).select(
        "date", col("close").alias("market_close")
    )
    return (
        bars.filter(~is_benchmark)
        .join(broadcast(benchmark_closes), "date")
        .select(
            *BAR_KEY,
            log_ratio("close", lag_value("close")).alias("own"),
            log_ratio("market_close", lag_value("market_close")).alias("market"),
        )
        .filter(col("own").isNotNull())
    )


def benchmark_beta(bars: DataFrame, benchmark: str, min_pairs: int = 30) -> DataFrame:
    """Fit a least-squares regression of each ticker's log returns on the benchmark's."""
    return (
        _align_benchmark_returns(bars, benchmark)
        .groupBy("ticker")
        .agg(
            F.count("*").cast("int").alias("pair_count"),
            when(varies("market"), regr_slope("own", "market")).alias("beta"),
            when(varies("market"), regr_intercept("own", "market")).alias("alpha"),
            correlation("own", "market").alias("correlation"),
        )
        .filter(col("pair_count") >= min_pairs)
    )


def rolling_correlation(bars: DataFrame, benchmark: str, frame: int = 60) -> DataFrame:
    """Compute each ticker's rolling benchmark correlation over ``frame`` aligned returns."""
    output_col = f"correlation_{frame}"

    def compute_correlations(
        own: np.ndarray, market: np.ndarray
    ) -> dict[str, np.ndarray]:
        # Subtract each window's first value so that a constant window has exactly zero variance.
        x, y = (
            windows - windows[:, :1]
            for windows in (
                _sliding_windows(own, frame),
                _sliding_windows(market, frame),
            )
        )
        sum_x, sum_y = x.sum(axis=1), y.sum(axis=1)
        variance_product = (np.vecdot(x, x) - sum_x**2 / frame) * (
            np.vecdot(y, y) - sum_y**2 / frame
        )
        denominator = np.sqrt(np.where(variance_product > 0, variance_product, np.nan))
        return {
            output_col: np.clip(
                (np.vecdot(x, y) - sum_x * sum_y / frame) / denominator, -1, 1
            )
        }

    aligned_returns = _align_benchmark_returns(bars, benchmark)
    return apply_per_series(
        aligned_returns, compute_correlations, ["own", "market"], f"{output_col} double"
    )


def risk_level_check(
    bars: DataFrame, dimension: DataFrame, min_returns: int = 30
) -> DataFrame:
    """Compare each ticker's volatility with the median for its risk level in the dimension table."""
    volatilities = (
        compute_log_returns(bars)
        .groupBy("ticker")
        .agg(
            stddev_samp("log_return").alias("volatility"), F.count("*").alias("returns")
        )
        .filter(col("returns") >= min_returns)
    )
    risk_levels = dimension.withColumn("risk_level", lower("risk_level"))
    assets = checkpoint(
        with_attribute(volatilities, risk_levels, "risk_level").select(
            "ticker", "risk_level", "volatility"
        )
    )
    medians = (
        with_median_values(assets, ["risk_level"], "volatility", "ticker")
        .groupBy("risk_level")
        .agg(avg("middle").alias("level_median"))
    )
    volatility = col("volatility")
    median = col("level_median")
    verdict = (
        when(volatility > 2 * median, "riskier")
        .when(volatility < median / 2, "calmer")
        .otherwise("fits")
    )
    return assets.join(medians, "risk_level").select(
        *assets.columns, median, verdict.alias("verdict")
    )
