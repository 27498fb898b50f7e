"""Named queries that enrich and adjust price histories using reference tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.defaults import RUN_DATE
from quotemill.operators import symbols
from quotemill.operators.dimension import with_point_in_time_attributes
from quotemill.sources.datasets import DataSource, read_daily_bars, read_table


def prices_with_dated_dimension(spark: SparkSession, source: DataSource) -> DataFrame:
    """Return each bar with its point-in-time sub-class and risk level."""
    return with_point_in_time_attributes(
        read_daily_bars(spark, source),
        read_table(spark, source, "ref_assets"),
        read_table(spark, source, "ref_asset_edits"),
        "sub_asset_class",
        "risk_level",
    )


def repair_split_scale(
    spark: SparkSession, source: DataSource, run_date: date = RUN_DATE
) -> DataFrame:
    """Adjust closes for later splits, removing the false price jumps left by the short lookback."""
    bars = read_daily_bars(spark, source, "ingestion_date")
    actions = read_table(spark, source, "corporate_actions")
    return symbols.adjust_closes_for_splits(
        bars, symbols.get_valid_corporate_actions(actions, "split", run_date)
    )


def resolve_symbol_chains(spark: SparkSession, source: DataSource) -> DataFrame:
    """Map each former symbol to its current symbol."""
    return symbols.build_symbol_chains(read_table(spark, source, "corporate_actions"))


def stitch_renamed_history(spark: SparkSession, source: DataSource) -> DataFrame:
    """Combine each asset's price history across renames into one series under its current symbol."""
    raw_prices = read_table(spark, source, "raw_prices")
    return symbols.stitch_symbol_history(
        raw_prices, resolve_symbol_chains(spark, source)
    )
