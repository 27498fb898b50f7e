"""The landing zone: raw backfills and daily loads, stored as one partition per batch."""

import hashlib
import re
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, bool_and, bool_or, col, count, lit, xxhash64
from pyspark.sql.types import StructType

from quotemill.schemas import BATCH_COLUMNS, RAW_COLUMNS, RAW_PRICES
from quotemill.session import (
    checkpoint,
    create_local_df,
    new_scratch_path,
    without_partition_sort,
)
from quotemill.sources import files
from quotemill.sources.raw_folder import (
    BATCH_FOLDER_PATTERN,
    LOAD_PREFIX,
    RawFolder,
    is_own,
)
from quotemill.sources.tables import Table

JOURNAL_SCHEMA = (
    "load_kind string, ingestion_date date, ticker string, outcome string, asset_class string, "
    "provider_rows bigint"
)
# Marks a directory that holds only the records that survived deduplication at compaction time.
COMPACTED_MARKER = "_COMPACTED"
# Limits memory use: each open file buffers a row group, and a task may have one open per batch.
_ROW_GROUP_BYTES = 16 << 20


class CompactedBatchError(ValueError):
    """A batch cannot be withdrawn because compaction removed the records that it superseded."""


class Batch(NamedTuple):
    """The partition key of a single load."""

    ingestion_date: date
    load_kind: str

    def under(self, base_path: str) -> str:
        """Return the batch's partition path under ``base_path``."""
        return f"{base_path}/ingestion_date={self.ingestion_date}/load_kind={self.load_kind}"


def batch_filter(batches: Collection[Batch]) -> Column:
    """Build a predicate for the given batches that allows partition and row group pruning."""
    predicates = (
        (col("load_kind") == load_kind)
        & col("ingestion_date").isin(
            [day for day, batch_kind in batches if batch_kind == load_kind]
        )
        for load_kind in {batch.load_kind for batch in batches}
    )
    return reduce(Column.__or__, predicates, lit(False))


def _write_batches(df: DataFrame, path: str) -> None:
    """Overwrite the batch partitions present in ``df``.

    The load ID is part of every file name, so it is always written and copied with the data.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    prefixed_writer = writer.option(
        "mapreduce.output.basename", f"{LOAD_PREFIX}{uuid.uuid4().hex}"
    )
    with without_partition_sort(df.sparkSession):
        configured_writer = prefixed_writer.option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        configured_writer.partitionBy(*BATCH_COLUMNS).parquet(path)


@dataclass(frozen=True)
class Landing:
    """Batches stored under ``folder``, optionally layered over a read-only ``archive``.

    The archive holds earlier loads in any Parquet layout, such as compaction output. A batch in
    ``folder`` shadows the same batch in the archive. External writers may add files to either. They
    may store dates as strings or timestamps (including INT96 and nanoseconds), which are read as
    UTC dates, and prices and volumes as any numeric type or as strings.
    """

    spark: SparkSession
    folder: str
    archive: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, archive: str | None = None) -> "Landing":
        """Create an empty landing zone in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark), archive)

    def location(self, batch: Batch) -> str:
        """Return the partition path of a batch."""
        return batch.under(self.folder)

    def write(self, df: DataFrame) -> None:
        """Write rows under a new load ID, overwriting only the batches present in ``df``."""
        _write_batches(df.select(*RAW_COLUMNS), self.folder)

    def read(self, parts_df: DataFrame | None = None) -> DataFrame:
        """Read all landed rows. Given the complete :meth:`parts`, planning opens no files."""
        scans = (
            source.read(
                None if parts_df is None else self._share_of(source, parts_df)
            ).filter(self._is_visible(source))
            for source in self._sources()
        )
        return reduce(DataFrame.union, scans).select(*RAW_COLUMNS)

    def read_remembering(self, cache_table: Table) -> DataFrame:
        """Read all landed rows, fetching footers only for files missing from ``cache_table``.

        The cache persists across runs and can be rebuilt, so it is safe for it to be lost or stale.
        An overwritten file gets a new version, so its footer is read again.
        """
        sources = self._sources()
        if cache_table.exists():
            cached_df = checkpoint(cache_table.read())
            for source in sources:
                source.recall(cached_df)
        df = self.read()
        if encoding_dfs := [
            encodings_df
            for src in sources
            if (encodings_df := src.encodings_to_note()) is not None
        ]:
            cache_table.replace(reduce(DataFrame.union, encoding_dfs).distinct())
        return df

    def read_batches(self, batches: Collection[Batch]) -> DataFrame:
        """Read the given batches from ``folder``, excluding the archive."""
        if not batches:
            return create_local_df(self.spark, [], RAW_PRICES)
        predicate = batch_filter(batches) & self._is_visible(self._current)
        return self._current.read().filter(predicate).select(*RAW_COLUMNS)

    def parts(
        self, known_df: DataFrame | None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return :meth:`RawFolder.parts` per file and batch, with an ``is_visible`` flag.

        ``among`` restricts the result to a subset of :meth:`arrivals` and skips file listing.
        """

        def get_source_parts(source: RawFolder, listing_df: DataFrame) -> DataFrame:
            is_visible = col("ingestion_date").isNotNull() & self._is_visible(source)
            flags = {
                "is_visible": is_visible,
                "is_archived": lit(source is self._archive),
            }
            return source.parts(listing_df, known_df).withColumns(flags)

        if among is not None:
            return get_source_parts(self._current, among)
        return reduce(
            DataFrame.union,
            (get_source_parts(source, source.listing()) for source in self._sources()),
        )

    def read_parts(self, parts_df: DataFrame, batches: Collection[Batch]) -> DataFrame:
        """Read ``batches`` from the files in the given :meth:`parts`, listing no other files."""
        scans = (
            source.read_files(self._share_of(source, parts_df)).filter(
                batch_filter(batches) & self._is_visible(source)
            )
            for source in self._sources()
        )
        return reduce(DataFrame.union, scans).select(*RAW_COLUMNS)

    def inventory(self) -> DataFrame:
        """Union the :meth:`RawFolder.inventory` of archive and folder. Each row costs one scan."""
        inventories = (
            source.inventory().withColumn("is_archived", lit(source is self._archive))
            for source in self._sources()
        )
        return reduce(DataFrame.union, inventories)

    def arrivals(self) -> DataFrame:
        """Return a streaming DataFrame with one row per new file in ``folder``."""
        return self._current.arrivals()

    def fingerprint(self) -> str:
        """Return a hash of the current state that changes when a batch is written or withdrawn."""
        listing_df = reduce(
            DataFrame.union, (source.listing() for source in self._sources())
        )
        version_stats = listing_df.agg(count("*"), bit_xor(xxhash64("version"))).first()
        state = (
            *version_stats,
            sorted(self._batches_under(self._records("withdrawn"))),
        )
        return hashlib.sha256(repr(state).encode()).hexdigest()[:16]

    def withdraw(self, *batches: Batch) -> bool:
        """Soft-delete batches from the landing zone and return whether any were found.

        Files containing only these batches move to ``<folder>_withdrawn``, where no reader sees
        them but they remain recoverable. Rows in the archive, or in files shared with other
        batches, stay in place and are hidden by a per-batch tombstone, which also applies in copies
        of the folder. A withdrawn batch can be loaded again.
        """
        is_requested = batch_filter(batches)
        affected_sources = [
            source
            for source in self._sources()
            if not source.read().filter(is_requested).isEmpty()
        ]
        if any(
            files.matching(self.spark, f"{source.path}/{COMPACTED_MARKER}")
            for source in affected_sources
        ):
            raise CompactedBatchError(
                "The copies that would take this load's place were compacted away. Withdraw it "
                "with the folders from before the compaction, and compact those again."
            )
        exclusive_paths, has_shared_files = (
            self._holdings(batches)
            if self._current in affected_sources
            else ([], False)
        )
        if has_shared_files or self._archive in affected_sources:
            for batch in batches:
                files.touch(self.spark, batch.under(self._records("withdrawn")))
        root = self._current.path
        trash_dir = f"{root}_withdrawn/{uuid.uuid4().hex}"
        for path in exclusive_paths:
            files.move(self.spark, path, trash_dir + path.removeprefix(root))
        return bool(affected_sources)

    def withdrawals(self) -> int:
        """Return a counter that increases with every withdrawal, without listing data files."""
        trash_dirs = files.matching(self.spark, f"{self._current.path}_withdrawn/*")
        return len(trash_dirs) + len(self._batches_under(self._records("withdrawn")))

    def write_journal(self, entries_df: DataFrame) -> None:
        """Write per-ticker load outcomes, overwriting only the loads present in ``entries_df``."""
        _write_batches(
            entries_df.hint("rebalance", *BATCH_COLUMNS), self._records("journal")
        )

    def read_journal(self) -> DataFrame:
        """Read the outcome for each load and ticker: ``landed``, or the reason it was skipped."""
        entries_df = self.spark.read.schema(JOURNAL_SCHEMA).parquet(
            self._records("journal")
        )
        return entries_df.select(*StructType.fromDDL(JOURNAL_SCHEMA).names)

    @cached_property
    def _current(self) -> RawFolder:
        return RawFolder(self.spark, self.folder)

    @cached_property
    def _archive(self) -> RawFolder | None:
        return None if self.archive is None else RawFolder(self.spark, self.archive)

    def _sources(self) -> list[RawFolder]:
        if self._archive is None:
            return [self._current]
        return (
            [self._archive, self._current]
            if self._current.exists()
            else [self._archive]
        )

    def _share_of(self, source: RawFolder, parts_df: DataFrame) -> DataFrame:
        return parts_df.filter(col("is_archived") == (source is self._archive))

    def _records(self, name: str) -> str:
        """Return a metadata path. Spark's readers skip directories with a leading underscore."""
        return f"{self.folder}/_records/{name}"

    def _is_visible(self, source: RawFolder) -> Column:
        withdrawn_batches = self._batches_under(self._records("withdrawn"))
        if source is self._archive:
            return ~batch_filter(withdrawn_batches | self._batches_under(self.folder))
        return ~batch_filter(withdrawn_batches) | is_own()

    def _batches_under(self, base_path: str) -> set[Batch]:
        paths = files.matching(self.spark, f"{base_path}/ingestion_date=*/load_kind=*")
        partition_values = (
            match.groups()
            for path in paths
            if (match := re.search(f"{BATCH_FOLDER_PATTERN}$", path))
        )
        return {
            Batch(date.fromisoformat(day), load_kind)
            for day, load_kind in partition_values
        }

    def _holdings(self, batches: Collection[Batch]) -> tuple[list[str], bool]:
        """Return the paths holding only these batches, and whether shared files also hold them."""
        root = self._current.path
        is_requested = batch_filter(batches)
        # A file's URI may format the root differently, but has the same number of path segments.
        depth = len(re.findall("[^/]+", root))
        unpartitioned_files = (
            self._current.read()
            .filter(
                ~col("file").rlike(f"^(?:[^/]+/+){{{depth}}}{BATCH_FOLDER_PATTERN}/")
            )
            .groupBy("file")
            .agg(
                bool_or(is_requested).alias("has_any"),
                bool_and(is_requested).alias("has_only"),
            )
            .filter("has_any")
            .collect()
        )
        exclusive_paths = [
            batch.under(root) for batch in self._batches_under(root) if batch in batches
        ]
        exclusive_paths += [
            unquote(row.file) for row in unpartitioned_files if row.has_only
        ]
        return exclusive_paths, not all(row.has_only for row in unpartitioned_files)
