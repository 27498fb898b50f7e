"""Active ticker counts, computed from incrementally updated monthly summaries.

Theta sketches are used because their estimate depends only on the set of tickers, not on arrival
order or duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    inline,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    xxhash64,
)

from quotemill.operators.bars import drop_missing_date_or_close
from quotemill.sources.tables import Table

# Sketches retain 2**14 hashes: counts are exact up to that many tickers and within about 1% above.
SKETCH_BITS = 14


def _merge_summaries(summaries: DataFrame, *group_cols: Column | str) -> DataFrame:
    return summaries.groupBy(*group_cols).agg(
        F.sum("row_count").alias("row_count"),
        theta_union_agg("tickers", SKETCH_BITS).alias("tickers"),
    )


def monthly_summaries(raw_bars: DataFrame) -> DataFrame:
    """Compute the row count and a Theta sketch of tickers per asset class and month."""
    return (
        drop_missing_date_or_close(raw_bars)
        .groupBy("asset_class", trunc("date", "month").alias("month"), "ticker")
        .count()
        .groupBy("asset_class", "month")
        .agg(
            F.sum("count").alias("row_count"),
            theta_sketch_agg(xxhash64("ticker"), SKETCH_BITS).alias("tickers"),
        )
    )


def update_summaries(new_rows: DataFrame, summary_table: Table) -> None:
    """Merge newly ingested rows into the stored summaries without rescanning historical rows."""
    summaries = monthly_summaries(new_rows)
    if summary_table.exists():
        summaries = _merge_summaries(
            summary_table.read().unionByName(summaries), "asset_class", "month"
        )
    summary_table.replace(summaries)


def active_tickers(summaries: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct tickers per asset class, by month and by year."""
    periods = [
        struct(lit(grain).alias("grain"), trunc("month", grain).alias("period_start"))
        for grain in ("month", "year")
    ]
    by_period = summaries.select("*", inline(array(*periods)))
    return (
        _merge_summaries(by_period, "asset_class", "grain", "period_start")
        .withColumn("active_tickers", theta_sketch_estimate("tickers"))
        .drop("tickers")
    )
