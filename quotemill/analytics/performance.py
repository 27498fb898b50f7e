"""Asset performance reports: resampled prices, returns and trends."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    date_add,
    datediff,
    dayofyear,
    exp,
    explode,
    first,
    floor,
    inline,
    lead,
    lit,
    log,
    max_by,
    posexplode,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    struct,
    trunc,
    when,
    year,
)

from quotemill.functions.series import (
    date_ordered_window,
    ohlcv_aggregates,
    is_last_bar_of_period,
    lag_value,
    relative_change,
    varies,
    series_window,
)
from quotemill.functions.values import positive_or_null
from quotemill.operators.bars import with_returns
from quotemill.operators.dimension import get_ticker_attributes
from quotemill.operators.ranking import (
    is_median_position,
    with_descending_rank,
    with_median_values,
    with_position,
)
from quotemill.session import checkpoint

MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


def resample(bars: DataFrame, grains: Sequence[str] = ("week", "month")) -> DataFrame:
    """Aggregate daily bars into calendar periods. Weeks start on Monday."""
    periods = [
        struct(lit(grain).alias("grain"), trunc("date", grain).alias("period_start"))
        for grain in grains
    ]
    # Repartition by ticker first so that each bar is shuffled once rather than once per grain.
    return (
        bars.repartition("ticker")
        .select("*", inline(array(*periods)))
        .groupBy("ticker", "grain", "period_start")
        .agg(*ohlcv_aggregates("date"))
    )


def latest_snapshot(bars: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return each ticker's latest bar with its name, daily return and trailing 365-day range."""
    age_days = datediff("last_date", "date")
    latest_bars = (
        with_returns(bars)
        .withColumn("last_date", F.max("date").over(series_window()))
        .filter(age_days < 365)
        .withColumns(
            {
                "high_365d": F.max("close").over(series_window()),
                "low_365d": F.min("close").over(series_window()),
            }
        )
        .filter(age_days == 0)
    )
    return latest_bars.join(
        get_ticker_attributes(dimension, "full_name"), "ticker", "left"
    ).select(
        "ticker",
        "full_name",
        "asset_class",
        "date",
        "close",
        "volume",
        "daily_return",
        "high_365d",
        "low_365d",
        ((col("high_365d") - col("close")) / positive_or_null("high_365d")).alias(
            "below_high"
        ),
    )


def trailing_returns(
    bars: DataFrame, report_date: date, horizons: Sequence[int] = (7, 30, 90, 365)
) -> DataFrame:
    """Compute each ticker's trailing returns as of the report date, ranked within each horizon."""

    def build_horizon_return(days: int) -> Column:
        start_date = when(col("date") <= report_date - timedelta(days), col("date"))
        period_return = relative_change(
            max_by("close", "date"), max_by("close", start_date)
        )
        return struct(
            lit(days).alias("horizon_days"),
            F.max(start_date).alias("start_date"),
            F.max("date").alias("end_date"),
            period_return.alias("period_return"),
        )

    returns = (
        bars.filter(col("date") <= report_date)
        .groupBy("ticker")
        .agg(
            array(*(build_horizon_return(days) for days in horizons)).alias("horizons")
        )
        .select("ticker", inline("horizons"))
    )
    ranked = with_descending_rank(returns, ["horizon_days"], "period_return", "ticker")
    return ranked.withColumnRenamed("rank", "return_rank")


def _get_monthly_closes(bars: DataFrame) -> DataFrame:
    """Return the last close per ticker and month, with ``date`` set to the first of the month."""
    return (
        bars.withColumn("ends_month", is_last_bar_of_period("month"))
        .filter("ends_month")
        .select("ticker", trunc("date", "month").alias("date"), "close")
    )


def _close_at_month_offset(months: int) -> Column:
    """Return the monthly close at an offset of ``months`` calendar months, or null if missing."""
    month_number = year("date") * 12 + F.month("date")
    return first("close").over(
        series_window().orderBy(month_number).rangeBetween(months, months)
    )


def monthly_return_grid(bars: DataFrame) -> DataFrame:
    """Pivot monthly returns into one row per ticker and year, and add the annual return."""
    monthly_returns = _get_monthly_closes(bars).withColumn(
        "month_return", relative_change("close", _close_at_month_offset(-1))
    )
    pivoted = monthly_returns.groupBy("ticker", year("date").alias("year")).agg(
        *(
            F.max(when(F.month("date") == month, col("month_return"))).alias(
                f"{name}_return"
            )
            for month, name in enumerate(MONTH_NAMES, start=1)
        ),
        max_by("close", "date").alias("close"),
    )
    prior_year_close = first("close").over(
        series_window().orderBy("year").rangeBetween(-1, -1)
    )
    return pivoted.withColumn(
        "year_return", relative_change("close", prior_year_close)
    ).drop("close")


def yearly_trend(bars: DataFrame, min_bars: int = 20) -> DataFrame:
    """Fit a least-squares regression of log close on days since 1 January per ticker and year."""
    log_close = log("close")
    day_offset = dayofyear("date") - 1
    close_varies = varies("close")
    return (
        bars.groupBy("ticker", year("date").alias("year"))
        .agg(
            count("*").cast("int").alias("bars"),
            when(close_varies, regr_slope(log_close, day_offset))
            .otherwise(0.0)
            .alias("daily_growth"),
            exp(regr_intercept(log_close, day_offset)).alias("start_level"),
            when(close_varies, regr_r2(log_close, day_offset)).alias("r_squared"),
        )
        .filter(col("bars") >= min_bars)
    )


def momentum_deciles(bars: DataFrame, lookback_months: int = 6) -> DataFrame:
    """Rank tickers into monthly momentum deciles and compute each one's median next-month return."""
    momentum_returns = checkpoint(
        _get_monthly_closes(bars)
        .select(
            "ticker",
            col("date").alias("month"),
            relative_change("close", _close_at_month_offset(-lookback_months)).alias(
                "momentum"
            ),
            relative_change(_close_at_month_offset(1), "close").alias("forward_return"),
        )
        .dropna()
    )
    position = col("position")
    group_size = col("group_size")
    decile_index = col("decile") - 1
    start = ceil(decile_index * group_size / 10)
    end = ceil((decile_index + 1) * group_size / 10)
    # A decile is a contiguous range of the sorted month, so its median momentum needs no extra sort.
    is_median = is_median_position(position - start, end - start)
    deciles = (
        with_position(momentum_returns, ["month"], ["momentum", "ticker"])
        .withColumn("decile", floor(10 * position / group_size).cast("int") + 1)
        .withColumn("momentum", when(is_median, col("momentum")))
        .select(*momentum_returns.columns, "decile")
    )
    return (
        with_median_values(deciles, ["month", "decile"], "forward_return", "ticker")
        .groupBy("month", "decile")
        .agg(
            count("*").alias("tickers"),
            avg("momentum").alias("median_momentum"),
            avg("middle").alias("median_forward_return"),
        )
    )


def event_returns(
    bars: DataFrame, actions: DataFrame, max_offset: int = 5, max_lag_days: int = 7
) -> DataFrame:
    """Compute mean and median returns around splits and dividends, by bar offset from the event.

    Each event is matched to the first bar on or up to ``max_lag_days`` after its ex-date. Events
    are exploded to one row per candidate date so that the match is an equi-join.
    """
    events = (
        actions.filter(
            col("action_type").isin("split", "dividend") & col("ex_date").isNotNull()
        )
        .select("ticker", "action_type", "ex_date")
        .distinct()
        .withColumn(
            "date", explode(sequence("ex_date", date_add("ex_date", max_lag_days)))
        )
    )
    window_returns = [
        lead("daily_return", offset).over(date_ordered_window())
        for offset in range(-max_offset, max_offset + 1)
    ]
    returns = checkpoint(
        with_returns(bars.join(events, "ticker", "left_semi"))
        .withColumns(
            {"previous_date": lag_value("date"), "nearby": array(*window_returns)}
        )
        .join(events, ["ticker", "date"])
        .filter(col("previous_date").isNull() | (col("previous_date") < col("ex_date")))
        .select(
            "ticker", "action_type", posexplode("nearby").alias("index", "daily_return")
        )
        .withColumn("bar_offset", col("index") - max_offset)
        .dropna()
    )
    return (
        with_median_values(
            returns, ["action_type", "bar_offset"], "daily_return", "ticker"
        )
        .groupBy("action_type", "bar_offset")
        .agg(
            count("*").alias("events"),
            avg("daily_return").alias("mean_return"),
            avg("middle").alias("median_return"),
        )
    )
