"""Read and unpivot wide provider files, with one line per day and a column group per ticker."""

from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    count,
    explode,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    sequence,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from quotemill.functions.days import parse_iso_day
from quotemill.functions.values import number, parse_decimal
from quotemill.operators.joins import prepare_lookup_table
from quotemill.schemas import VALUE_COLUMNS
from quotemill.session import checkpoint

PANEL_FIELDS = ("open", "high", "low", "close", "adj_close", "volume")
STRIPE_BYTES = 1 << 20

# Header cells have the form TICKER__Field and are split on the last double underscore.
_HEADER_CELL_PATTERN = r"(?s)\A(.*)__(.*)\z"


def read_panel_lines(spark: SparkSession, path: str, delivered_on: date) -> DataFrame:
    """Read text files into the :func:`split_panel_lines` schema. ``file_id`` is a hash of the path.

    Spark splits large files across tasks, so a file is never loaded as a single row. A line's
    number is its index within its split plus the line count of all preceding splits.
    """
    text_df = spark.read.text(path, lineSep="\n").select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_size").alias("file_size"),
        col("_metadata.file_block_start").alias("split"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )
    non_empty_df = text_df.filter(col("line") != "")
    lines_df = checkpoint(
        non_empty_df.withColumn("serial", monotonically_increasing_id())
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split")
    )
    offsets_df = (
        lines_df.groupBy("file_id", "split")
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            "file_id",
            "split",
            (cumulative_lines - 1 - col("last_serial")).alias("shift"),
        )
    )
    return lines_df.join(prepare_lookup_table(offsets_df), ["file_id", "split"]).select(
        "file_id",
        lit(delivered_on).alias("delivered_on"),
        "file_size",
        (col("serial") + col("shift")).cast("int").alias("line_no"),
        "line",
    )


def split_panel_lines(panels_df: DataFrame) -> DataFrame:
    """Explode rows of ``file_id``, ``delivered_on`` and ``content`` into one row per line.

    Empty lines are dropped, and ``line_no`` is 0 for the header. A file without lines yields one
    row with null ``line_no`` and ``line``.
    """
    lines = array_remove(split("content", r"\r?\n"), "")
    with_size_df = panels_df.withColumn("file_size", octet_length("content"))
    return with_size_df.select(
        "file_id",
        "delivered_on",
        "file_size",
        posexplode_outer(lines).alias("line_no", "line"),
    )


def parse_header_columns(lines_df: DataFrame) -> DataFrame:
    """Parse the header cells after the date into ``position``, ``cell``, ``ticker`` and ``field``.

    The ticker's case is preserved. The field is lowercased, with spaces replaced by ``_``, and is
    not validated against the known fields.
    """
    cells_df = lines_df.filter(col("line_no") == 0).select(
        "file_id", "file_size", posexplode(split("line", ",")).alias("position", "cell")
    )
    field = translate(
        regexp_extract("cell", _HEADER_CELL_PATTERN, 2),
        f"{ascii_uppercase} ",
        f"{ascii_lowercase}_",
    )
    ticker = regexp_extract("cell", _HEADER_CELL_PATTERN, 1)
    return cells_df.filter(col("position") > 0).withColumns(
        {"ticker": ticker, "field": field}
    )


def _get_field_positions(lines_df: DataFrame) -> DataFrame:
    """Return each known field's position per file and ticker, using the first of any duplicates."""
    return (
        parse_header_columns(lines_df)
        .filter(col("field").isin(*PANEL_FIELDS))
        .groupBy("file_id", "file_size", "ticker")
        .agg(
            *(
                F.min(when(col("field") == name, col("position"))).alias(f"{name}_at")
                for name in PANEL_FIELDS
            )
        )
    )


def unpivot_panels(lines_df: DataFrame, stripe_bytes: int = STRIPE_BYTES) -> DataFrame:
    """Unpivot to one typed, unadjusted bar per file, data line and ticker, keeping all-null bars.

    Headers are treated as data rather than as a schema, so the query plan is independent of ticker
    count and column order. The lines from :func:`split_panel_lines` are salted with a stripe number
    and the field positions are replicated per stripe, so large files are parsed in parallel.
    ``has_adj_close`` distinguishes a missing column from an empty cell.
    """
    num_stripes = ceil(col("file_size") / stripe_bytes)
    join_keys = ["file_id", "stripe"]
    positions_df = _get_field_positions(lines_df).withColumn(
        "stripe", explode(sequence(lit(0), num_stripes - 1))
    )
    data_lines_df = (
        lines_df.filter(col("line_no") > 0)
        .withColumn("stripe", col("line_no") % num_stripes)
        .repartition(*join_keys)
        .withColumn("cells", split("line", ","))
        .withColumn("date", parse_iso_day(get("cells", 0)))
    )
    return data_lines_df.join(positions_df, join_keys).select(
        "file_id",
        "line_no",
        "ticker",
        "date",
        *(
            parse_decimal(get("cells", f"{name}_at")).alias(name)
            for name in PANEL_FIELDS
        ),
        "delivered_on",
        col("adj_close_at").isNotNull().alias("has_adj_close"),
    )


def unpivot_columns(panel_df: DataFrame) -> DataFrame:
    """Unpivot one panel with ``Date`` and ``TICKER__Field`` columns into long-format bars.

    If no ticker has an ``Adj Close`` column, the result has no ``adj_close``; if only some lack it,
    those fall back to their close. The query plan grows with the number of columns, so use
    :func:`unpivot_panels` for many or very wide files.
    """
    columns_by_ticker: dict[str, dict[str, Column]] = {}
    for name in panel_df.columns:
        ticker, separator, field = name.rpartition("__")
        field = field.lower().replace(" ", "_")
        if separator and field in PANEL_FIELDS:
            columns_by_ticker.setdefault(ticker, {}).setdefault(
                field, number(f"`{name}`")
            )
    if not columns_by_ticker:
        raise ValueError("The panel has no column that is named like TICKER__Close.")
    has_adj_close = any(
        "adj_close" in columns for columns in columns_by_ticker.values()
    )
    fields = PANEL_FIELDS if has_adj_close else VALUE_COLUMNS

    def build_bar_struct(ticker: str, columns: dict[str, Column]) -> Column:
        values = dict.fromkeys(VALUE_COLUMNS, lit(None).cast("double")) | columns
        values.setdefault("adj_close", values["close"])
        return struct(
            lit(ticker).alias("ticker"), *(values[f].alias(f) for f in fields)
        )

    bars = array(
        *(
            build_bar_struct(ticker, columns)
            for ticker, columns in columns_by_ticker.items()
        )
    )
    return panel_df.select(col("Date").alias("date"), inline(bars))
