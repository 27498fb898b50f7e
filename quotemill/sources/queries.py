"""Queries that normalize the source tables in a data directory to long-format bars."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators.ingest import union_feeds
from quotemill.schemas import PRICE_COLUMNS
from quotemill.sources.datasets import read_table
from quotemill.sources.panels import PANEL_FIELDS, split_panel_lines, unpivot_panels


def unpivot_wide_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide panel files into typed long-format bars, unadjusted and unvalidated."""
    bars_df = unpivot_panels(
        split_panel_lines(read_table(spark, data_dir, "panel_files"))
    )
    return bars_df.select("file_id", "line_no", "ticker", "date", *PANEL_FIELDS)


def union_price_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw, provider and intraday bars without dropping any rows."""
    feeds = {
        name: read_table(spark, data_dir, name).withColumnRenamed("bar_time", "date")
        for name in ("raw_prices", "provider_bars", "intraday_bars")
    }
    return union_feeds(feeds).select(
        "feed",
        "ticker",
        "date",
        *PRICE_COLUMNS,
        "adj_close",
        "volume",
        "asset_class",
        "ingestion_date",
        "source",
    )
