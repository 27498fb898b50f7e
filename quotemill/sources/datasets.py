"""Readers for the input tables, always with an explicit schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from quotemill import schemas
from quotemill.operators.bars import BAR_KEY, daily_bars, filter_positive_close
from quotemill.sources.files import matching

# Report input: a data folder of NAME.parquet tables, or a mapping of table name to DataFrame.
DataSource = str | Mapping[str, DataFrame]

# By default, file streams skip files over a week older than the newest. This disables that cutoff.
_UNLIMITED_MAX_FILE_AGE = "36500d"
# Approximate micro-batch size when processing a backlog.
MAX_BYTES_PER_TRIGGER = 16 << 30


class MissingTableError(LookupError):
    """Raised when a report requires a table that was not provided."""


def read_files(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read Parquet, JSON Lines or CSV files. CSV headers must match the schema."""
    reader = spark.read.schema(schema).format(file_format)
    if file_format == "csv":
        reader = reader.options(header=True, enforceSchema=False)
    return reader.load(path)


def create_file_stream_reader(
    spark: SparkSession, schema: str, **options: str
) -> DataStreamReader:
    """Create a streaming reader that picks up new files regardless of their age."""
    defaults = {
        "maxFileAge": _UNLIMITED_MAX_FILE_AGE,
        "maxBytesPerTrigger": str(MAX_BYTES_PER_TRIGGER),
    }
    return spark.readStream.schema(schema).options(**defaults | options)


def stream_files(
    spark: SparkSession, folder: str, schema: str, **options: str
) -> DataFrame:
    """Stream the Parquet files in a folder as they arrive."""
    return create_file_stream_reader(spark, schema, **options).parquet(folder)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data: DataSource, name: str) -> DataFrame:
    """Read one of :data:`quotemill.schemas.INPUT_TABLES` from a data folder or a table mapping."""
    if isinstance(data, Mapping):
        if name not in data:
            raise MissingTableError(f"The input table {name} was not given.")
        return data[name]
    return read_files(spark, table_path(data, name), schemas.INPUT_TABLES[name])


def read_input_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the input tables that exist in a data folder, keyed by name."""
    existing = (
        name
        for name in schemas.INPUT_TABLES
        if matching(spark, table_path(data_dir, name))
    )
    return {name: read_table(spark, data_dir, name) for name in existing}


def read_daily_bars(spark: SparkSession, data: DataSource, *columns: str) -> DataFrame:
    """Read one bar per ticker and day, with ``ticker``, ``date``, ``close`` and extra ``columns``.

    Null dates are excluded. If a fact table with these columns is provided as ``asset_prices``, it
    is used directly to avoid deduplicating the landed rows.
    """
    facts_df = data.get("asset_prices") if isinstance(data, Mapping) else None
    if facts_df is not None and set(columns) <= set(facts_df.columns):
        return facts_df.filter(col("date").isNotNull()).select(
            *BAR_KEY, "close", *columns
        )
    return daily_bars(read_table(spark, data, "raw_prices"), *columns)


def read_priced_bars(spark: SparkSession, data: DataSource, *columns: str) -> DataFrame:
    """Like :func:`read_daily_bars`, but exclude bars whose close is zero or negative."""
    return filter_positive_close(read_daily_bars(spark, data, *columns))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table. A glob pattern lets the source be a single file or a folder."""
    return stream_files(
        spark, table_path(data_dir, f"{{{name}}}"), schemas.INPUT_TABLES[name]
    )
