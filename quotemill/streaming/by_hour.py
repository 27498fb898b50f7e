"""Incremental tables on the live feed that recompute the hours affected by new or revised bars."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, pmod, unix_date, xxhash64

from quotemill.operators import intraday
from quotemill.session import checkpoint, checkpoint_with_metrics, create_local_df
from quotemill.sources.tables import Table
from quotemill.streaming.sinks import DatedFolder, HourlyFolder, StreamRun

# A late bar rewrites one bucket of its date, so use more buckets for feeds with many tickers.
TICKER_BUCKETS = 4
_VERSION_LOG_SCHEMA = f"{intraday.DATED_FEED_SCHEMA}, hour int"


def _with_hour(feed: DataFrame) -> DataFrame:
    valid_df = intraday.normalize_feed(feed).filter(col("bar_time").isNotNull())
    return valid_df.withColumn("hour", intraday.epoch_hour("bar_time"))


def _repartition_by_hour(df: DataFrame, num_hours: int) -> DataFrame:
    """Repartition by hour for writing. A backlog uses all cores even if its hours are small."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, "hour")
        if num_hours > parallelism
        else df.hint("rebalance", "hour")
    )


def _append_and_read_versions(
    table: Table, batch_df: DataFrame, batch_id: int, hours: set[int]
) -> DataFrame:
    """Append a micro-batch to the table's version log and return all bar versions in ``hours``."""
    version_log = DatedFolder(
        table.spark, f"{table.location}_versions", _VERSION_LOG_SCHEMA
    )
    version_log.add(batch_df.sortWithinPartitions("date", "hour"), batch_id)
    versions_df = version_log.read_days(
        {intraday.epoch_hour_to_date(hour) for hour in hours}
    )
    return versions_df.filter(col("hour").isin(list(hours)))


def maintain_hourly_table(
    feed: DataFrame,
    table: Table,
    run: StreamRun,
    transform: Callable[[DataFrame], DataFrame],
    hours_back: int = 0,
) -> None:
    """Maintain ``table``, partitioned by ``hour``, as the result of ``transform`` on the full feed.

    Each micro-batch is appended to a log of bar versions, and the affected hours are recomputed
    from that log. Parquet statistics skip the other hours, so the cost of a trigger does not grow
    during the day, and a late bar rewrites only its own hour. Set ``hours_back`` if a bar also
    affects the results of that many preceding hours.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df, (batch_hours,) = checkpoint_with_metrics(
            batch_df, collect_set("hour")
        )
        affected_hours = {
            hour - offset for hour in batch_hours for offset in range(hours_back + 1)
        }
        input_hours = {
            hour + offset for hour in affected_hours for offset in range(hours_back + 1)
        }
        result_df = transform(
            _append_and_read_versions(table, batch_df, batch_id, input_hours)
        )
        updates_df = result_df.filter(col("hour").isin(list(affected_hours)))
        table.replace_partitions(
            _repartition_by_hour(updates_df, len(affected_hours)), ["hour"]
        )

    run.process(_with_hour(feed), process_batch)


def maintain_daily_bars(
    feed: DataFrame, table: Table, run: StreamRun, buckets: int = TICKER_BUCKETS
) -> None:
    """Maintain daily bars per ticker and source, partitioned by ``date`` and ticker ``bucket``.

    Affected partitions are rolled up from the recomputed hourly bars and those of the day's other
    hours, which are stored alongside the table. ``buckets`` must not change for an existing table.
    """
    schema = intraday.aggregate_hourly_bars(
        create_local_df(table.spark, [], _VERSION_LOG_SCHEMA)
    ).schema
    hourly_store = HourlyFolder(table.spark, f"{table.location}_hours", schema)
    bucket = pmod(xxhash64("ticker"), buckets).cast("int")
    partition_cols = ["date", "bucket"]
    partition_id = unix_date("date").cast("bigint") * buckets + bucket

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df, (hours, partition_ids) = checkpoint_with_metrics(
            batch_df, collect_set("hour"), collect_set(partition_id)
        )
        aggregated_df = intraday.aggregate_hourly_bars(
            _append_and_read_versions(table, batch_df, batch_id, {*hours})
        )
        updates_df = checkpoint(_repartition_by_hour(aggregated_df, len(hours)))
        hourly_store.replace_hours(updates_df)
        days = {intraday.epoch_hour_to_date(hour) for hour in hours}
        other_hours = {
            hour for day in days for hour in intraday.date_to_epoch_hours(day)
        } - {*hours}
        hourly_df = updates_df.unionByName(hourly_store.read_hours(other_hours)).filter(
            partition_id.isin(partition_ids)
        )
        daily_df = intraday.roll_up_hourly_to_daily(hourly_df).withColumn(
            "bucket", bucket
        )
        table.replace_partitions(
            daily_df.hint("rebalance", *partition_cols), partition_cols
        )

    run.process(_with_hour(feed), process_batch)


def maintain_sliding_volume(feed: DataFrame, table: Table, run: StreamRun) -> None:
    """Maintain volume over one-hour sliding windows, partitioned by window start hour."""
    maintain_hourly_table(feed, table, run, intraday.sliding_volume, hours_back=1)


def maintain_sessions(feed: DataFrame, table: Table, run: StreamRun) -> None:
    """Maintain a table of feed sessions per hour. Read it with :func:`read_sessions`."""
    maintain_hourly_table(feed, table, run, intraday.hourly_sessions)


def read_sessions(table: Table) -> DataFrame:
    """Read the feed sessions, merging those that span hour boundaries."""
    return intraday.merge_hourly_sessions(table.read())


def maintain_comparison(feed: DataFrame, table: Table, run: StreamRun) -> None:
    """Maintain a source comparison table. Matching bars are kept to overwrite stale divergences."""
    maintain_hourly_table(feed, table, run, intraday.compared_sources)


def read_divergences(table: Table) -> DataFrame:
    """Read the bars that differ between the two sources or are missing from one."""
    return table.read().filter(col("status") != intraday.AGREED).drop("hour")
