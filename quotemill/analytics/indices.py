"""Listings, delistings and an index of the most traded assets in each asset class."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_if,
    desc,
    exp,
    inline,
    lit,
    struct,
    trunc,
    when,
)

from quotemill.functions.series import expanding_window
from quotemill.operators.bars import compute_log_returns, turnover
from quotemill.operators.ranking import top_per_group


def listing_changes(
    bars: DataFrame, report_date: date, max_inactive_days: int = 30
) -> DataFrame:
    """Count listings, delistings and active assets per asset class for each month with a change.

    An asset is considered delisted if its last bar is more than ``max_inactive_days`` before the
    report date, and is counted under that bar's asset class. Averages over currently listed assets
    omit these assets (survivorship bias).
    """
    date_ranges = (
        bars.filter(col("date") <= report_date)
        .groupBy("ticker")
        .agg(
            F.min("date").alias("first_date"),
            F.max(struct("date", "asset_class")).alias("last"),
        )
    )
    last_date = col("last.date")
    delisting_date = when(
        last_date < report_date - timedelta(max_inactive_days), last_date
    )

    def build_event(event_date: Column, is_listing: bool) -> Column:
        return struct(
            trunc(event_date, "month").alias("month"), lit(is_listing).alias("began")
        )

    events = array(
        build_event(col("first_date"), True), build_event(delisting_date, False)
    )
    return (
        date_ranges.select("last.asset_class", inline(events))
        .filter(col("month").isNotNull())
        .groupBy("asset_class", col("month").alias("date"))
        .agg(count_if("began").alias("began"), count_if(~col("began")).alias("ended"))
        .withColumn(
            "trading",
            F.sum(col("began") - col("ended")).over(expanding_window("asset_class")),
        )
        .withColumnRenamed("date", "month")
    )


def leader_index(bars: DataFrame, size: int = 20) -> DataFrame:
    """Build a geometric index per asset class of the top ``size`` assets by prior-month turnover.

    Constituents are equally weighted, and a missing bar counts as a zero return. Selection uses
    only data available at the start of the month, avoiding look-ahead bias. The base level is 100.
    """
    month = trunc("date", "month")
    group_cols = ["asset_class", "month"]
    prior_turnover = (
        bars.filter(col("volume") > 0)
        .groupBy("asset_class", add_months(month, 1).alias("month"), "ticker")
        .agg(F.sum(turnover()).alias("turnover"))
    )
    constituents = top_per_group(
        prior_turnover, group_cols, [desc("turnover"), "ticker"], size
    ).select(
        *group_cols,
        "ticker",
        F.max("place").over(Window.partitionBy(*group_cols)).alias("members")
    )
    returns = compute_log_returns(bars).select(
        "ticker", "date", month.alias("month"), "log_return"
    )
    return (
        returns.join(constituents, ["ticker", "month"])
        .groupBy("asset_class", "date", "members")
        .agg((F.sum("log_return") / col("members")).alias("log_return"))
        .withColumn(
            "index_level",
            100 * exp(F.sum("log_return").over(expanding_window("asset_class"))),
        )
    )
