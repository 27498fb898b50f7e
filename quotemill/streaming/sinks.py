"""Streaming query runner and idempotent Parquet sinks for exactly-once micro-batch writes."""

import threading
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quotemill.session import create_local_df
from quotemill.sources import files
from quotemill.sources.landing import Landing

CLEANUP_INTERVAL_SECONDS = 900


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming job.

    Without an ``interval``, the job processes all available files and stops. With one, such as
    ``"1 minute"``, it keeps running and rescans every ``sweep_seconds`` for changes that the
    stream cannot detect.
    """

    checkpoint: str
    interval: str | None = None
    sweep_seconds: int = CLEANUP_INTERVAL_SECONDS

    def process(
        self, stream: DataFrame, batch_fn: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``batch_fn`` with each micro-batch and its ID, blocking until the query ends."""
        self._start(stream, batch_fn).awaitTermination()

    def follow(
        self, landing: Landing, ingest: Callable[[DataFrame | None], None]
    ) -> None:
        """Call ``ingest`` with each micro-batch's files, or with None to request a full rescan.

        The stream does not see the archive, or files that were deleted or overwritten in place.
        A full rescan therefore happens once per run, after a withdrawal and every
        ``sweep_seconds``. An ``availableNow`` run also rescans in its first micro-batch, so that
        new and removed files are processed together. Calls are serialized, and a failed call
        stops the query.
        """
        withdrawals, lock = (
            landing.withdrawals() if self.interval else None
        ), threading.Lock()

        def process_batch(batch_df: DataFrame, _: int) -> None:
            nonlocal withdrawals
            previous_withdrawals, withdrawals = withdrawals, landing.withdrawals()
            with lock:
                ingest(batch_df if withdrawals == previous_withdrawals else None)

        if not self.interval:
            self.process(landing.arrivals(), process_batch)
            ingest(None)
            return
        ingest(None)
        query = self._start(landing.arrivals(), process_batch)
        try:
            while not query.awaitTermination(self.sweep_seconds):
                with lock:
                    ingest(None)
        finally:
            query.stop()

    def _start(
        self, stream: DataFrame, batch_fn: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.option(
            "checkpointLocation", self.checkpoint
        ).trigger(**trigger)
        return writer.foreachBatch(batch_fn).start()


def collect_distinct_dates(
    df: DataFrame, date_col: Column | str = "date"
) -> set[date | None]:
    """Collect the distinct dates to the driver, which is safe as dates have low cardinality."""
    return {value for (value,) in df.select(date_col).distinct().collect()}


def date_filter(dates: Collection[date]) -> Column:
    """Return a predicate on ``date`` that enables partition pruning."""
    return col("date").isin(list(dates))


@dataclass(frozen=True)
class HourlyFolder:
    """A job's output, stored as Parquet files partitioned by ``hour``.

    A catalog table would list the files of every partition after each write. This class reads
    only the requested partitions.
    """

    spark: SparkSession
    location: str
    schema: StructType

    def replace_hours(self, df: DataFrame) -> None:
        """Overwrite only the ``hour`` partitions present in ``df``."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("hour").parquet(self.location)

    def read_hours(self, hours: Collection[int]) -> DataFrame:
        """Read the partitions for ``hours``, skipping any that do not exist."""
        pattern = f"{self.location}/hour={{{','.join(map(str, hours))}}}"
        paths = files.matching(self.spark, pattern) if hours else []
        if not paths:
            return create_local_df(self.spark, [], self.schema.toDDL())
        reader = self.spark.read.schema(self.schema).option("basePath", self.location)
        return reader.parquet(*paths)


@dataclass(frozen=True)
class DatedFolder:
    """Parquet sink partitioned by ``date`` and batch ID. A replayed batch overwrites its own files.

    The directory is tied to a single checkpoint, since a new checkpoint restarts batch IDs at 0.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ("date",)

    def read(self) -> DataFrame:
        """Read all rows written so far."""
        return self._scan(files.matching(self.spark, self.path)).drop("micro_batch")

    def read_days(self, dates: Collection[date | None]) -> DataFrame:
        """Read the given dates, including ``micro_batch``, without listing other dates' files."""
        parent_glob = "*/" * self.partition_by.index("date")
        patterns = (
            f"{self.path}/{parent_glob}date={day or files.NULL_PARTITION}"
            for day in dates
        )
        return self._scan(
            [path for glob in patterns for path in files.matching(self.spark, glob)]
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch idempotently."""
        (
            df.withColumn("micro_batch", lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partition_by, "micro_batch")
            .parquet(self.path)
        )

    def add_unseen(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch, deduplicating on ``bar_id`` within it and against earlier batches.

        Duplicates share a date, so only the dates present in ``df`` are scanned.
        """
        new_df = df.dropDuplicates(["bar_id"])
        if batch_id > 0:
            existing_df = self.read_days(collect_distinct_dates(df)).filter(
                col("micro_batch") < batch_id
            )
            new_df = new_df.join(existing_df, "bar_id", "left_anti")
        self.add(new_df, batch_id)

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = f"{self.schema}, micro_batch bigint"
        if not paths:
            return create_local_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
