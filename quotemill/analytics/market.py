"""Market-wide reports: dashboards, breadth, top movers and turnover distribution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    trunc,
    weekday,
    when,
    year,
)

from quotemill.analytics.technical import is_above_with_tolerance
from quotemill.functions.days import weekday_name
from quotemill.functions.series import lag_value, expanding_window
from quotemill.functions.values import zero_if_null, positive_or_null
from quotemill.operators.bars import turnover, with_returns
from quotemill.operators.dimension import with_attribute
from quotemill.operators.indicators import LONG_WINDOW_BARS, moving_average
from quotemill.operators.marts import filter_asset_class
from quotemill.operators.ranking import top_per_group, with_median_values
from quotemill.operators.totals import aggregate_with_totals

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Approximate percentiles have a rank error of about 1 / PERCENTILE_ACCURACY of the group's rows.
PERCENTILE_ACCURACY = 10_000


def _month() -> Column:
    return trunc("date", "month").alias("month")


def _returns_by_sub_class(
    bars: DataFrame, dimension: DataFrame, asset_class: str
) -> DataFrame:
    """Compute returns before filtering by asset class, since a ticker's class can change."""
    return with_attribute(
        filter_asset_class(with_returns(bars), asset_class),
        dimension,
        "sub_asset_class",
    )


def dashboard_daily(
    bars: DataFrame, dimension: DataFrame, asset_class: str
) -> DataFrame:
    """Compute ticker count, volume, turnover and median return per day and sub-class."""
    group_cols = ["date", "sub_asset_class"]
    returns = _returns_by_sub_class(bars, dimension, asset_class).select(
        *group_cols, "ticker", "close", "volume", "daily_return"
    )
    return (
        with_median_values(returns, group_cols, "daily_return", "ticker")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("tickers"),
            zero_if_null(F.sum(positive_or_null("volume"))).alias("total_volume"),
            zero_if_null(F.sum(turnover())).alias("turnover"),
            avg("middle").alias("median_return"),
        )
    )


def weekday_profile(
    bars: DataFrame, dimension: DataFrame, asset_class: str
) -> DataFrame:
    """Compute mean return, share of positive returns and mean volume per sub-class and weekday."""
    daily_return = col("daily_return")
    volume = col("volume")
    return (
        _returns_by_sub_class(bars, dimension, asset_class)
        .filter(daily_return.isNotNull())
        .groupBy("sub_asset_class", weekday("date").alias("weekday"))
        .agg(
            weekday_name(F.min("date")).alias("day_of_week_name"),
            count("*").alias("bars"),
            avg(daily_return).alias("mean_return"),
            avg((daily_return > 0).cast("double")).alias("up_share"),
            avg(when(volume >= 0, volume)).alias("mean_volume"),
        )
        .drop("weekday")
    )


def top_movers(bars: DataFrame, places: int = 5) -> DataFrame:
    """Return the top gainers and losers per day and asset class, with ties broken by ticker."""
    daily_return = col("daily_return")
    group_cols = ["date", "asset_class", "side"]
    movers = (
        with_returns(bars)
        .filter(daily_return != 0)
        .withColumn("side", when(daily_return > 0, "gain").otherwise("loss"))
    )
    return top_per_group(
        movers, group_cols, [F.abs(daily_return).desc(), "ticker"], places
    ).select(*group_cols, "place", "ticker", "close", daily_return)


def breadth(bars: DataFrame) -> DataFrame:
    """Count advancers, decliners and assets above their long moving average per day and class."""
    close = col("close")
    previous_close = col("previous_close")
    long_ma = col("ma_30")
    net_advances = col("advancers") - col("decliners")
    return (
        bars.withColumns(
            {
                "previous_close": lag_value("close"),
                "ma_30": moving_average(LONG_WINDOW_BARS),
            }
        )
        .filter(previous_close.isNotNull())
        .groupBy("date", "asset_class")
        .agg(
            count_if(close > previous_close).alias("advancers"),
            count_if(close < previous_close).alias("decliners"),
            count_if(close == previous_close).alias("unchanged"),
            count_if(is_above_with_tolerance(close, long_ma, long_ma)).alias(
                "above_ma_30"
            ),
        )
        .withColumn(
            "advance_line", F.sum(net_advances).over(expanding_window("asset_class"))
        )
    )


def turnover_rollup(bars: DataFrame, dimension: DataFrame) -> DataFrame:
    """Roll up bars, tickers and turnover by class, sector and month, with sub- and grand totals."""
    monthly = bars.groupBy("ticker", "asset_class", _month()).agg(
        count("*").alias("bars"), F.sum(turnover()).alias("turnover")
    )
    rollup_cols = ["asset_class", "sector", "month"]
    return aggregate_with_totals(
        with_attribute(monthly, dimension, "sector"),
        [rollup_cols, rollup_cols[:2], rollup_cols[:1]],
        zero_if_null(F.sum("bars")).alias("bars"),
        count_distinct("ticker").alias("tickers"),
        zero_if_null(F.sum("turnover")).alias("turnover"),
    )


def turnover_concentration(bars: DataFrame) -> DataFrame:
    """Compute the top ticker, top-10 share and Herfindahl index of turnover per class and month."""
    group_cols = ["asset_class", "month"]
    ticker_turnover = col("turnover")
    monthly = (
        bars.filter(col("volume") > 0)
        .groupBy("asset_class", _month(), "ticker")
        .agg(F.sum(turnover()).alias("turnover"))
    )
    totals = monthly.groupBy(*group_cols).agg(
        count("*").alias("tickers"),
        F.sum(ticker_turnover).alias("total"),
        F.sum(ticker_turnover * ticker_turnover).alias("squares"),
    )
    top10_stats = (
        top_per_group(monthly, group_cols, [ticker_turnover.desc(), "ticker"], 10)
        .groupBy(*group_cols)
        .agg(
            min_by("ticker", "place").alias("leader"),
            F.max(ticker_turnover).alias("largest"),
            F.sum(ticker_turnover).alias("top10"),
        )
    )
    total = col("total")
    return totals.join(top10_stats, group_cols).select(
        *group_cols,
        "tickers",
        "leader",
        (col("largest") / total).alias("leader_share"),
        (col("top10") / total).alias("top10_share"),
        (col("squares") / (total * total)).alias("concentration"),
    )


def return_percentiles(
    bars: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Approximate daily return percentiles per asset class and year using bounded-size sketches."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        with_returns(bars)
        .filter(col("daily_return").isNotNull())
        .groupBy("asset_class", year("date").alias("year"))
        .agg(
            count("*").alias("return_count"),
            percentile_approx("daily_return", quantiles, PERCENTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", posexplode("estimates").alias("index", "estimate"))
        .withColumn("percentile", get(lit(list(percentiles)), "index"))
        .select("asset_class", "year", "percentile", "return_count", "estimate")
    )
