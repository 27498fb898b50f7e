"""Read the raw bar Parquet files under a path, regardless of their writer or directory layout.

The file listing is a DataFrame, so file metadata is processed on the executors. A *native* file is
one written by this library: its path encodes its batch and load id, so it is identified without
being opened and keeps its identity when its folder is copied. A *foreign* file, from any other
writer, is opened once to detect its column encoding and is identified by a checksum of its rows.
A missing ``load_kind`` defaults to a backfill for files named ``historical_DAY.parquet`` and to a
daily load otherwise. A missing ``ingestion_date`` defaults to the date in the file name, then to
``UNKNOWN_DAY``. Rows in the null ``ingestion_date`` partition also get ``UNKNOWN_DAY``.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    isnull,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    shiftright,
    split,
    transform,
    try_url_decode,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from quotemill.functions.days import to_day
from quotemill.schemas import (
    BATCH_COLUMNS,
    HISTORICAL,
    INCREMENTAL,
    RAW_COLUMNS,
    RAW_PRICES,
)
from quotemill.session import checkpoint, checkpoint_with_metrics, create_local_df
from quotemill.sources import files
from quotemill.sources.datasets import create_file_stream_reader
from quotemill.sources.foreign_parquet import (
    UNREADABLE,
    UNSTAMPED_SUFFIX,
    read_dated_parquet,
    infer_missing_encodings,
)

# Native file names start with this prefix, followed by the load id.
LOAD_PREFIX = "load-"
# Above this many paths, scan the whole folder and filter instead of passing explicit paths.
MAX_NAMED_PATHS = 1_000
# Below this many files, reading the footers is faster than reading a table of cached encodings.
MIN_CACHED_FILES = 16
# Matches a foreign load: a file, numbered file or folder named after its load date.
LOAD_FILE_PATTERN = (
    r"/(?:historical_)?(\d{4}-\d\d-\d\d)[^/]*\.parquet(?:[._-]?\d+|/[^/]+)?$"
)
# Default ingestion date, chosen so that a duplicate from any dated load takes precedence.
UNKNOWN_DAY = date(1970, 1, 1)
# Matches a batch's partition path. Excludes the null partition, which starts with an underscore.
BATCH_FOLDER_PATTERN = r"ingestion_date=(\d{4}-\d\d-\d\d)/load_kind=(?!_)(\w+)"

_NATIVE_FILE_PATTERN = rf"{BATCH_FOLDER_PATTERN}/{LOAD_PREFIX}[0-9a-f]{{32}}-[^/]+$"
_OWN_LAYOUT = "/".join(BATCH_COLUMNS)
_OWN_ENCODING = "own"
# Layout prefix for files with a non-partition folder above one of their partition folders.
_NESTED_GLOB = "*/"
_BACKFILL_FILE_PATTERN = r"/historical_\d{4}-\d\d-\d\d[^/]*\.parquet"
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_OPTIONS = {"recursiveFileLookup": "true", "ignoreMissingFiles": "true"}
_CHECKSUM_SCHEMA = "version string, encoding string, ingestion_date date, load_kind string, checksum decimal(30)"


class UnreadableFileError(OSError):
    """A landed file is truncated or is not Parquet. Skipping it would risk data loss."""


def is_own() -> Column:
    """Return whether ``file`` is a native file. As a filter, this prunes files without a read."""
    return col("file").rlike(_NATIVE_FILE_PATTERN)


def load_kind_from_filename() -> Column:
    """Infer the load kind from the name of a foreign ``file``."""
    return when(col("file").rlike(_BACKFILL_FILE_PATTERN), HISTORICAL).otherwise(
        INCREMENTAL
    )


def date_from_filename() -> Column:
    """Parse the load date from the name of a foreign ``file``, or return null if it has none."""
    return to_day(regexp_extract("file", LOAD_FILE_PATTERN, 1))


def _partition_values(column_names: Sequence[str]) -> dict[str, Column]:
    """Parse partition columns from the ``file`` path. Filters on them prune files before a read."""

    def url_decode(text: Column) -> Column:
        return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)

    def extract_value(name: str) -> Column:
        # Values are escaped twice: once in the folder name and again in the URI.
        text = url_decode(url_decode(regexp_extract("file", f".*/{name}=([^/]*)/", 1)))
        return nullif(text, lit(files.NULL_PARTITION))

    fields = (
        field for field in StructType.fromDDL(RAW_PRICES) if field.name in column_names
    )
    return {
        field.name: extract_value(field.name).try_cast(field.dataType)
        for field in fields
    }


def _scan_group_key() -> Column:
    """Return the (layout, encoding) key that groups files which can share a scan."""
    return array("layout", "encoding")


def _parent_folder() -> Column:
    return regexp_replace("path", "/[^/]*$", "")


def _checksum() -> Column:
    """Sum the row hashes into a checksum that is independent of row order and file boundaries."""
    # xxhash64 ignores nulls, so hash each column's null flag as well.
    row_hash = xxhash64(*RAW_COLUMNS, *(isnull(name) for name in RAW_COLUMNS))
    high = F.sum(shiftright(row_hash, 32))
    low = F.sum(row_hash.bitwiseAND(2**32 - 1))
    return (
        (high.cast("decimal(19)") * 2**32 + low).cast("decimal(30)").alias("checksum")
    )


def _require_readable(files_df: DataFrame, encodings: Iterable[str]) -> None:
    if UNREADABLE in encodings:
        paths_df = files_df.filter(col("encoding") == UNREADABLE).select("path")
        sample = "".join(f"\n  {path}" for (path,) in paths_df.orderBy("path").take(10))
        raise UnreadableFileError(
            f"{paths_df.count()} landed files have no Parquet footer:{sample}"
        )


class RawFolder:
    """Reader for a folder or single file of raw bars. Rows include their source ``file`` URI."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self._encodings: DataFrame | None = None
        self._n_encodings = 0

    def exists(self) -> bool:
        """Return whether the path exists, even if it contains no files."""
        return bool(files.matching(self.spark, self.path))

    def listing(self) -> DataFrame:
        """Return one row per ``file``, with a ``version`` that changes if its content may have."""
        files_df = self._described(
            self.spark.read.load(self.path, "binaryFile", **_LISTING_OPTIONS)
        )
        # Spark partitions by file size even though only metadata is read.
        return files_df.coalesce(self.spark.sparkContext.defaultParallelism)

    def arrivals(self) -> DataFrame:
        """Stream the :meth:`listing`, emitting each file once without opening it."""
        parent, _, name = self.path.rpartition("/")
        reader = create_file_stream_reader(
            self.spark, _LISTING_SCHEMA, **_LISTING_OPTIONS
        )
        # Use a glob so that the path can be a single file or not exist yet.
        return self._described(reader.load(f"{parent}/{{{name}}}", "binaryFile"))

    def read(self, files_df: DataFrame | None = None) -> DataFrame:
        """Read all rows, scanning the root path directly if all files are in one scan group.

        Encodings are cached, so later reads only open the footers of new files. If ``files_df``
        lists every file with its ``encoding``, no footers are opened.
        """
        groups_agg = collect_set(_scan_group_key())
        is_standard = is_own() & (col("layout") == _OWN_LAYOUT)
        if files_df is not None:
            (scan_groups,) = files_df.agg(groups_agg).first()
        elif (files_df := self.listing()).filter(~is_standard).isEmpty():
            scan_groups = [(_OWN_LAYOUT, _OWN_ENCODING)]
        else:
            files_df, (scan_groups, self._n_encodings) = checkpoint_with_metrics(
                self._with_encoding(files_df), groups_agg, count("*")
            )
            self._encodings = files_df.select("version", "encoding")
        _require_readable(files_df, (encoding for _, encoding in scan_groups))
        if len(scan_groups) == 1:
            return self._scan(*scan_groups[0], [self.path])
        return self._scan_each(self._highest_paths(files_df).collect())

    def inventory(self) -> DataFrame:
        """Return ``files``, ``bytes`` and ``first_path`` per ``layout`` and ``encoding``."""
        grouped = self._with_encoding(self.listing()).groupBy("layout", "encoding")
        return grouped.agg(
            count("*").alias("files"),
            F.sum("size").alias("bytes"),
            F.min("path").alias("first_path"),
        )

    def encodings_to_note(self) -> DataFrame | None:
        """Return the last read's ``version`` and ``encoding`` pairs, or None if too few to save."""
        return self._encodings if self._n_encodings >= MIN_CACHED_FILES else None

    def recall(self, encodings_df: DataFrame) -> None:
        """Restore the encoding cache from another process's :meth:`encodings_to_note`."""
        self._encodings = encodings_df

    def read_files(self, files_df: DataFrame) -> DataFrame:
        """Read files with a known ``encoding``, listing the folder only if there are too many."""
        path_rows = self._paths_of(files_df).limit(MAX_NAMED_PATHS + 1).collect()
        if len(path_rows) > MAX_NAMED_PATHS:
            return (
                self.read()
                .join(files_df, "file", "left_semi")
                .select(*RAW_COLUMNS, "file")
            )
        _require_readable(files_df, (row.encoding for row in path_rows))
        return self._scan_each(path_rows)

    def checksums(self, files_df: DataFrame, cached_df: DataFrame | None) -> DataFrame:
        """Return the given files with their ``encoding`` and a ``checksum`` per file and batch.

        Only file versions missing from ``cached_df``, a previous result, are opened. An empty file
        yields one row with null batch columns.
        """
        if cached_df is None:
            cached_df = create_local_df(self.spark, [], _CHECKSUM_SCHEMA)
        known_df = files_df.join(
            cached_df.select(*StructType.fromDDL(_CHECKSUM_SCHEMA).names), "version"
        )
        new_df = files_df.join(cached_df, "version", "left_anti")
        if new_df.isEmpty():
            return known_df
        new_df = checkpoint(self._with_encoding(new_df))
        if self._encodings is None:
            self._encodings = new_df.select("version", "encoding")
        checksums_df = (
            self.read_files(new_df).groupBy("file", *BATCH_COLUMNS).agg(_checksum())
        )
        return known_df.unionByName(new_df.join(checksums_df, "file", "left"))

    def parts(self, files_df: DataFrame, cached_df: DataFrame | None) -> DataFrame:
        """Return :meth:`checksums` with a ``content_id`` stable across copies and mtime changes.

        Native files need no checksum: their id is the file name, which includes the load id.
        """
        day, load_kind = (
            regexp_extract("file", _NATIVE_FILE_PATTERN, group) for group in (1, 2)
        )
        native_df = files_df.filter(is_own()).withColumns(
            {
                "encoding": lit(_OWN_ENCODING),
                "ingestion_date": day.try_cast("date"),
                "load_kind": load_kind,
            }
        )
        foreign_df = self.checksums(files_df.filter(~is_own()), cached_df)
        content_id = coalesce(col("checksum").cast("string"), "version")
        parts_df = foreign_df.unionByName(native_df, allowMissingColumns=True)
        return parts_df.withColumn("content_id", content_id)

    def _described(self, listing_df: DataFrame) -> DataFrame:
        """Select file metadata. ``layout`` holds the partition column names in the file's path."""
        file = col("_metadata.file_path")
        size = col("_metadata.file_size")
        signature = concat_ws(
            " ", file, size, unix_millis("_metadata.file_modification_time")
        )
        relative_path = replace("path", lit(self.path))
        partition_names = regexp_extract_all(relative_path, lit("/([^/=]+)=[^/]*(?=/)"))
        prefix = when(
            relative_path.rlike("/[^/=]+/[^/=]+=[^/]*/"), _NESTED_GLOB
        ).otherwise("")
        return listing_df.select(
            file.alias("file"),
            "path",
            size.alias("size"),
            coalesce(regexp_substr(file, lit(_NATIVE_FILE_PATTERN)), signature).alias(
                "version"
            ),
            concat(prefix, array_join(partition_names, "/")).alias("layout"),
        )

    def _with_encoding(self, files_df: DataFrame) -> DataFrame:
        encoding = when(is_own(), _OWN_ENCODING)
        if self._encodings is not None:
            files_df = files_df.join(self._encodings, "version", "left")
            encoding = encoding.otherwise(nullif("encoding", lit(UNREADABLE)))
        files_df = files_df.withColumn("encoding", encoding)
        return infer_missing_encodings(files_df, self.path, MAX_NAMED_PATHS)

    def _paths_of(self, files_df: DataFrame) -> DataFrame:
        """Return the distinct paths to scan, using the batch folder for native files."""
        path = when(is_own(), _parent_folder()).otherwise(col("path"))
        return files_df.select("layout", "encoding", path).distinct()

    def _highest_paths(self, files_df: DataFrame) -> DataFrame:
        """Return the fewest paths that cover a full listing, each containing one scan group."""
        segments = split(replace("path", lit(f"{self.path}/")), "/")
        path_prefixes = transform(
            segments,
            lambda _, depth: concat_ws(
                "/", lit(self.path), F.slice(segments, 1, depth + 1)
            ),
        )
        uniform_df = (
            files_df.select(
                explode(path_prefixes).alias("path"), _scan_group_key().alias("shape")
            )
            .groupBy("path")
            .agg(collect_set("shape").alias("shapes"))
            .filter(F.size("shapes") == 1)
        )
        parents_df = uniform_df.select(col("path").alias("parent"))
        scan_group = col("shapes")[0]
        roots_df = uniform_df.withColumn("parent", _parent_folder()).join(
            parents_df, "parent", "anti"
        )
        return roots_df.select(scan_group[0], scan_group[1], "path")

    def _scan_each(self, path_rows: Iterable[Row]) -> DataFrame:
        """Group the paths by layout and encoding, scan each group and union the results."""
        paths_by_group = defaultdict(list)
        for layout, encoding, path in sorted(path_rows):
            paths_by_group[layout, encoding].append(files.escape_glob(path))
        scans = [
            self._scan(*scan_group, paths)
            for scan_group, paths in paths_by_group.items()
        ]
        if not scans:
            return create_local_df(self.spark, [], f"{RAW_PRICES}, file string")
        return reduce(DataFrame.union, scans)

    def _scan(self, layout: str, encoding: str, paths: Sequence[str]) -> DataFrame:
        # Spark's partition discovery supports one base path and fails if it finds several.
        is_nested = layout.startswith(_NESTED_GLOB)
        options = {"basePath": self.path}
        if is_nested or not layout:
            options = {"recursiveFileLookup": "true"}
        if is_native := encoding == _OWN_ENCODING:
            encoding = "date"
            options = options | {"pathGlobFilter": f"{LOAD_PREFIX}*"}
        non_date_schema = RAW_PRICES.removeprefix("date date, ")
        partition_cols = layout.split("/")
        df = read_dated_parquet(
            self.spark, paths, encoding, non_date_schema, partition_cols, **options
        )
        df = df.select(*RAW_COLUMNS, col("_metadata.file_path").alias("file"))
        if is_nested:
            df = df.withColumns(_partition_values(partition_cols))
        if is_native:
            return df
        # Fill ingestion_date only in the two cases below, to keep predicate pushdown elsewhere.
        ingestion_date = col("ingestion_date")
        if "ingestion_date" in partition_cols:
            ingestion_date = coalesce(ingestion_date, lit(UNKNOWN_DAY))
        elif encoding.endswith(UNSTAMPED_SUFFIX):
            ingestion_date = coalesce(
                ingestion_date, date_from_filename(), lit(UNKNOWN_DAY)
            )
        load_kind = coalesce("load_kind", load_kind_from_filename())
        return df.withColumns(
            {"ingestion_date": ingestion_date, "load_kind": load_kind}
        )
