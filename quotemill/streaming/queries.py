"""Run the streaming jobs as queries on a data folder.

Each query streams all available files from the folder into a new scratch warehouse and returns
the stored result.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotemill.schemas import VALUE_COLUMNS
from quotemill.session import new_scratch_path
from quotemill.sources.datasets import stream_table, table_path
from quotemill.sources.landing import Landing
from quotemill.sources.tables import Table, Warehouse
from quotemill.streaming import boards, by_hour, records
from quotemill.streaming.sinks import StreamRun


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame, Table, StreamRun], None],
) -> Table:
    table = Warehouse.scratch(spark).table("result")
    job(
        stream_table(spark, data_dir, "intraday_bars"),
        table,
        StreamRun(new_scratch_path(spark)),
    )
    return table


def stream_land_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the live feed exactly once and return all rows, accepted or quarantined."""
    sink = records.intraday_folder(spark, new_scratch_path(spark))
    feed = stream_table(spark, data_dir, "intraday_bars")
    records.land_intraday(feed, sink, StreamRun(new_scratch_path(spark)))
    return sink.read().select(
        "bar_id",
        "ticker",
        "source",
        "bar_time",
        "date",
        *VALUE_COLUMNS,
        "received_at",
        "status"
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live prices that deviate by 5% or more from the asset's previous daily close."""
    alert_sink = records.alert_folder(spark, new_scratch_path(spark))
    records.raise_price_alerts(
        stream_table(spark, data_dir, "intraday_bars"),
        Landing(spark, table_path(data_dir, "raw_prices")),
        Warehouse.scratch(spark).table("alert_baselines"),
        alert_sink,
        StreamRun(new_scratch_path(spark)),
    )
    return alert_sink.read().select(*records.ALERT_COLUMNS)


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bars aggregated from the live feed, including all revisions and late data."""
    table = _run_streaming_job(spark, data_dir, by_hour.maintain_daily_bars)
    return table.read().select("ticker", "source", "date", *VALUE_COLUMNS, "bars")


def stream_sliding_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's volume and volume-weighted price over a one-hour sliding window."""
    return (
        _run_streaming_job(spark, data_dir, by_hour.maintain_sliding_volume)
        .read()
        .drop("hour")
    )


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous sessions of each live feed, which show trading hours and outages."""
    return by_hour.read_sessions(
        _run_streaming_job(spark, data_dir, by_hour.maintain_sessions)
    )


def stream_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that differ between the two live providers or are missing from one."""
    return by_hour.read_divergences(
        _run_streaming_job(spark, data_dir, by_hour.maintain_comparison)
    )


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest live price for each asset."""
    return _run_streaming_job(spark, data_dir, boards.maintain_latest_prices).read()


def stream_latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's latest return, moving averages and volatility."""
    landing = Landing(spark, table_path(data_dir, "raw_prices"))
    table = Warehouse.scratch(spark).table("latest_indicators")
    boards.maintain_latest_indicators(
        landing, table, StreamRun(new_scratch_path(spark))
    )
    return table.read().drop("recent_bars")
