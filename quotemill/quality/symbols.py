"""Ticker consistency checks across the universe, dimension, price and mart tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    ifnull,
    lit,
    size,
    sort_array,
    when,
)

from quotemill.functions.series import varies
from quotemill.functions.tickers import ticker_short
from quotemill.functions.values import null_if_empty
from quotemill.operators.ingest import resolve_asset_class
from quotemill.operators.marts import filter_asset_class


def dimension_coverage(
    universe_df: DataFrame, dimension_df: DataFrame, raw_df: DataFrame
) -> DataFrame:
    """Report each ticker's row count per table, asset class conflicts and impact on the mart."""
    tables = {"universe": universe_df, "dimension": dimension_df, "raw": raw_df}
    count_dfs = (
        df.filter(col("ticker").isNotNull())
        .groupBy("ticker", "asset_class")
        .count()
        .withColumn("table", lit(name))
        for name, df in tables.items()
    )
    row_counts = (
        F.sum(when(col("table") == name, col("count")).otherwise(0)).alias(
            f"{name}_rows"
        )
        for name in tables
    )
    has_prices = col("raw_rows") > 0
    mart_effect = (
        when(has_prices & (col("dimension_rows") > 1), "multiplied")
        .when(has_prices & (col("dimension_rows") == 0), "unmatched")
        .otherwise("none")
    )
    return (
        reduce(DataFrame.union, count_dfs)
        .groupBy("ticker")
        .agg(
            *row_counts,
            resolve_asset_class(
                when(col("table") == "universe", col("asset_class"))
            ).alias("universe_class"),
            ifnull(varies(null_if_empty("asset_class")), lit(False)).alias(
                "class_conflict"
            ),
        )
        .withColumn("mart_effect", mart_effect)
    )


def find_short_ticker_collisions(
    bars_df: DataFrame, asset_class: str = "crypto"
) -> DataFrame:
    """Find short tickers shared by multiple assets in a class's mart, and the days they collide."""
    bars_df = filter_asset_class(bars_df, asset_class).withColumn(
        "ticker_short", ticker_short("ticker")
    )
    # Count by ticker and by date in one pass; the column outside a row's grouping set is null.
    counts_df = bars_df.groupingSets(
        [["ticker_short", "ticker"], ["ticker_short", "date"]],
        "ticker_short",
        "ticker",
        "date",
    ).count()
    collision_date = when(col("count") > 1, col("date"))
    return (
        counts_df.filter(col("ticker").isNotNull() | collision_date.isNotNull())
        .groupBy("ticker_short")
        .agg(
            sort_array(collect_list("ticker")).alias("tickers"),
            count(collision_date).alias("clash_days"),
            F.min(collision_date).alias("first_clash"),
            F.max(collision_date).alias("last_clash"),
        )
        .filter(size("tickers") > 1)
        .withColumn("tickers", array_join("tickers", ","))
    )
