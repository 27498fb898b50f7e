"""Read Parquet files from external writers, which store bar columns with different types.

A file's *encoding* is a short schema signature, such as ``int96 volume=bigint``: the storage type
of ``date``, followed by each other column whose type differs from the landing schema. Files with
the same encoding are read in one scan using their stored types, then cast to the target types.
"""

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    col,
    concat,
    conv,
    count,
    count_distinct,
    date_from_unix_date,
    least,
    length,
    lit,
    pmod,
    substring,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from quotemill.functions.values import number
from quotemill.schemas import RAW_PRICES
from quotemill.sources import files

# External files may contain ancient dates and INT96 timestamps. Read them without rebasing.
NO_REBASE_OPTIONS = {"datetimeRebaseMode": "CORRECTED", "int96RebaseMode": "CORRECTED"}

# The read schema type for each date encoding. Reading nanosecond timestamps as raw bigint values
# avoids the session-wide legacy setting that schema inference would require.
DATE_ENCODINGS = {"date": "date", "int96": "timestamp", "nanos": "bigint"}
# Appended to the encoding of a file in which ``ingestion_date`` may be null.
UNSTAMPED_SUFFIX = " unstamped"
# The encoding of a file that has no Parquet footer.
UNREADABLE = "unreadable"

_RAW_COLUMN_TYPES = dict(column.split() for column in RAW_PRICES.split(", "))
# Maps regexes over a column's physical and logical type to Spark types. The first match wins.
_PARQUET_TO_SPARK_TYPES = {
    "Null": "void",
    "Date": "date",
    "INT96|milliseconds|microseconds": "timestamp",
    "Decimal": "decimal({0.precision},{0.scale})",
    "bitWidth=64, isSigned=false": "decimal(20,0)",
    "INT64|bitWidth=32, isSigned=false": "bigint",
    "INT32": "int",
    "FLOAT": "float",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "BYTE_ARRAY": "string",
}
_MICROS_PER_DAY = 86_400 * 10**6


def _ticks_to_utc_date(ticks: Column, ticks_per_day: int) -> Column:
    """Floor epoch ticks to a UTC date. Integer math is exact near midnight and before 1970."""
    ticks_since_midnight = pmod(ticks, lit(ticks_per_day))
    epoch_days = call_function("div", ticks - ticks_since_midnight, lit(ticks_per_day))
    return date_from_unix_date(epoch_days.cast("int"))


def _cast_column(name: str, source_type: str, target_type: str) -> Column:
    """Cast a column, or null if invalid. For dates, bigint is epoch nanos and int is epoch days."""
    match source_type, target_type:
        case "void", _:
            return lit(None).cast(target_type)
        case "timestamp", "date":
            return _ticks_to_utc_date(unix_micros(name), _MICROS_PER_DAY)
        case "bigint", "date":
            return _ticks_to_utc_date(col(name), _MICROS_PER_DAY * 1000)
        case "int", "date":
            return date_from_unix_date(name)
        case _:
            return col(name).try_cast(target_type)


def read_dated_parquet(
    spark: SparkSession,
    paths: str | Sequence[str],
    encoding: str,
    columns: str,
    partition_columns: Collection[str] = (),
    **options: str,
) -> DataFrame:
    """Read ``date`` as a UTC date, without calendar rebasing, along with the given ``columns``.

    Values of ``partition_columns`` come from the directory names, regardless of file contents.
    """
    target_schema = StructType.fromDDL(f"date date, {columns}")
    target_types = {
        field.name: field.dataType.simpleString() for field in target_schema
    }
    date_encoding, *type_specs = encoding.removesuffix(UNSTAMPED_SUFFIX).split()
    file_types = [
        ("date", DATE_ENCODINGS.get(date_encoding, date_encoding)),
        *(spec.split("=") for spec in type_specs),
    ]
    type_overrides = {
        name: dtype
        for name, dtype in file_types
        if name not in partition_columns and dtype != target_types.get(name, dtype)
    }
    ddl_fields = (
        f"`{name}` {dtype}"
        for name, dtype in (target_types | type_overrides).items()
        if dtype != "void"
    )
    reader = spark.read.schema(", ".join(ddl_fields))
    df = reader.load(paths, "parquet", **NO_REBASE_OPTIONS, **options)
    casts = {
        name: _cast_column(name, dtype, target_types[name])
        for name, dtype in type_overrides.items()
    }
    return df.withColumns(casts).select(*target_types)


def infer_missing_encodings(
    listing_df: DataFrame, root: str, max_explicit_paths: int
) -> DataFrame:
    """Infer the ``encoding`` of each listed ``path`` under ``root`` where it is null.

    Footers are read on the executors. If Arrow cannot access the file system, Spark must read each
    file in full to extract its footer, so files must be under 2 GB. Up to ``max_explicit_paths``
    files are then loaded by path; beyond that, ``root`` is scanned with a file size filter.
    """
    is_encoding_missing = col("encoding").isNull()
    if opener := _get_arrow_opener(root):
        inferred = _make_encoding_udf(opener)(when(is_encoding_missing, col("path")))
        return listing_df.withColumn("encoding", coalesce("encoding", inferred))
    pending_df = listing_df.filter(is_encoding_missing)
    reader = listing_df.sparkSession.read.format("binaryFile")
    paths = [
        files.escape_glob(path)
        for (path,) in pending_df.select("path").take(max_explicit_paths + 1)
    ]
    if not paths:
        return listing_df
    if len(paths) <= max_explicit_paths:
        binary_df = reader.load(paths, recursiveFileLookup=True)
    else:
        size_filter = col("length").between(
            *pending_df.agg(F.min("size"), F.max("size")).first()
        )
        binary_df = reader.load(root, recursiveFileLookup=True).filter(size_filter)
    inferred = binary_df.select(
        "path", _make_encoding_udf(pa.BufferReader)(_extract_footer()).alias("found")
    )
    joined_df = listing_df.join(inferred, "path", "left")
    return joined_df.withColumn("encoding", coalesce("encoding", "found")).drop("found")


def _get_arrow_opener(root: str) -> Callable[[str], pa.NativeFile] | None:
    """Return a function that opens files under ``root`` with Arrow, or None if inaccessible."""
    try:
        file_system, base_path = FileSystem.from_uri(
            quote(re.sub("^s3a:", "s3:", root), safe=":/@")
        )
        if file_system.get_file_info(base_path).type == FileType.NotFound:
            return None
    except (pa.ArrowException, OSError):
        return None
    return lambda path: file_system.open_input_file(base_path + path.removeprefix(root))


def _extract_footer() -> Column:
    """Extract the footer, footer length and magic bytes from a Parquet file's ``content``."""
    length_hex_bytes = (
        F.hex(substring("content", -offset, 1)) for offset in (5, 6, 7, 8)
    )
    declared_size = conv(concat(*length_hex_bytes), 16, 10).cast("bigint") + 8
    size = least(declared_size, length("content")).cast("int")
    return substring("content", -size, size)


def _make_encoding_udf(
    opener: Callable[..., pa.NativeFile],
) -> Callable[[Column], Column]:
    def read_encoding(source: str | bytes) -> str:
        with opener(source) as file:
            try:
                footer = pq.read_metadata(file)
            except pa.ArrowInvalid:
                return UNREADABLE
        return _infer_encoding(footer)

    def read_encodings(sources: pa.Array) -> pa.Array:
        return pa.array(
            [source and read_encoding(source) for source in sources.to_pylist()],
            pa.string(),
        )

    return arrow_udf(read_encodings, "string")


def _infer_encoding(footer: pq.FileMetaData) -> str:
    """Infer a file's encoding from its footer.

    Missing columns read as null in any type, so they default to the landing schema. A string
    ``ingestion_date`` may fail to parse, so it is treated as possibly null.
    """
    file_types = _RAW_COLUMN_TYPES | {
        column.path.lower(): _to_spark_type(column) for column in footer.schema
    }
    encoding_by_type = {dtype: name for name, dtype in DATE_ENCODINGS.items()}
    mismatched_columns = (
        name for name, dtype in _RAW_COLUMN_TYPES.items() if file_types[name] != dtype
    )
    type_specs = "".join(
        f" {name}={file_types[name]}" for name in mismatched_columns if name != "date"
    )
    has_ingestion_dates = file_types[
        "ingestion_date"
    ] != "string" and _has_complete_ingestion_dates(footer)
    return (
        encoding_by_type.get(file_types["date"], file_types["date"])
        + type_specs
        + ("" if has_ingestion_dates else UNSTAMPED_SUFFIX)
    )


def _to_spark_type(column: pq.ColumnSchema) -> str:
    parquet_type = f"{column.physical_type} {column.logical_type}"
    matching_types = (
        dtype
        for pattern, dtype in _PARQUET_TO_SPARK_TYPES.items()
        if re.search(pattern, parquet_type)
    )
    return next(matching_types).format(column)


def _has_complete_ingestion_dates(footer: pq.FileMetaData) -> bool:
    """Return whether the column statistics show a non-null ``ingestion_date`` in every row."""
    row_groups = map(footer.row_group, range(footer.num_row_groups))
    chunks = (
        row_group.column(index)
        for row_group in row_groups
        for index in range(footer.num_columns)
    )
    column_stats = (
        chunk.statistics
        for chunk in chunks
        if chunk.path_in_schema.lower() == "ingestion_date"
    )
    return footer.num_rows == sum(
        stats.num_values for stats in column_stats if stats and stats.has_null_count
    )


def read_file_sets(
    spark: SparkSession, paths: Mapping[str, str], columns: str
) -> DataFrame:
    """Read one path per encoding and union the results, adding an ``encoding`` column."""
    dfs = (
        read_dated_parquet(spark, path, encoding, columns).withColumn(
            "encoding", lit(encoding)
        )
        for encoding, path in paths.items()
    )
    return reduce(DataFrame.unionByName, dfs)


def compute_daily_stats(bars_df: DataFrame) -> DataFrame:
    """Compute row count, ticker count and max close per encoding and date, to compare file sets."""
    return bars_df.groupBy("encoding", "date").agg(
        count("*").alias("row_count"),
        count_distinct("ticker").alias("tickers"),
        F.max(number("close")).alias("max_close"),
    )
