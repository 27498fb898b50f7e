"""Parse daily bars from JSON or CSV lines. Invalid lines get a reject reason and never raise."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_csv,
    from_json,
    get,
    lit,
    md5,
    monotonically_increasing_id,
    regexp_count,
    schema_of_variant,
    upper,
    when,
)

from quotemill.functions.days import parse_iso_day
from quotemill.functions.tickers import parse_ticker
from quotemill.functions.values import parse_decimal
from quotemill.schemas import PRICE_COLUMNS, VALUE_COLUMNS

CSV_FIELDS = ("symbol", "date", *VALUE_COLUMNS)

# Variants accept any JSON value, so a type mismatch in one field does not affect the others.
_JSON_BAR_SCHEMA = (
    "symbol variant, date variant, volume variant, "
    "quote struct<open variant, high variant, low variant, close variant>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches Spark's CSV parser: only a quote at the start of a field can escape commas.
_CSV_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|"[^",]*+"[^",]++|[^",][^,]*+|)'


def read_feed_files(
    spark: SparkSession, path: str, file_format: str, delivered_on: date
) -> DataFrame:
    """Read feed files as one row per line, with a ``line_id`` that is unique within this read."""
    return spark.read.text(path).select(
        monotonically_increasing_id().alias("line_id"),
        lit(file_format).alias("file_format"),
        lit(delivered_on).alias("delivered_on"),
        col("value").alias("line"),
    )


def _cast_bar_fields(
    lines: DataFrame, raw_fields: Mapping[str, Column], parse_error: Column
) -> DataFrame:
    """Cast each line's fields. ``parse_error`` is the reason a line failed to parse, or null."""
    parsers = {"ticker": parse_ticker, "date": parse_iso_day}
    typed_fields = {
        name: when(col("unreadable").isNull(), parsers.get(name, parse_decimal)(name))
        for name in raw_fields
    }
    reject_reason = coalesce(
        "unreadable",
        *(
            when(col(name).isNull(), f"no_{name}")
            for name in ("ticker", "date", "close")
        ),
    )
    return (
        lines.withColumns({**raw_fields, "unreadable": parse_error})
        .withColumns(typed_fields)
        .select(
            "line_id",
            *raw_fields,
            reject_reason.alias("reject_reason"),
            "delivered_on",
            "line",
        )
    )


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON objects with ``symbol``, ``date``, ``volume`` and a ``quote`` of OHLC prices.

    Spark's parser ignores anything after the first value. To detect trailing content, each line is
    first wrapped in an array with its own MD5 digest, a sentinel that the line cannot contain. The
    digest is the second element only if the line is exactly one complete JSON value.
    """
    digest = md5("line")
    wrapped_json = concat(lit("["), "line", lit(',"'), digest, lit('"]'))
    second_element = get(
        from_json(wrapped_json, "array<string>", _STRICT_JSON_OPTIONS), 1
    )
    is_well_formed = col("line").rlike(r"^\s*\{") & (second_element == digest)
    parsed_df = lines.withColumn(
        "bar", from_json("line", _JSON_BAR_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    bar = col("bar")
    raw_fields = {
        "ticker": when(
            schema_of_variant(bar.symbol) == "STRING", bar.symbol.cast("string")
        ),
        "date": bar.date.cast("string"),
        **{name: bar.quote[name].cast("string") for name in PRICE_COLUMNS},
        "volume": bar.volume.cast("string"),
    }
    return _cast_bar_fields(
        parsed_df, raw_fields, when(is_well_formed, None).otherwise("malformed")
    )


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines of :data:`CSV_FIELDS`. Any field may be double-quoted."""
    schema = ", ".join(f"{name} string" for name in CSV_FIELDS)
    parsed_df = lines.withColumn("fields", from_csv("line", schema, {"escape": '"'}))
    line_pattern = rf"\A{','.join([_CSV_FIELD_PATTERN] * len(CSV_FIELDS))}\z"
    is_well_formed = col("line").rlike(line_pattern) & (
        regexp_count("line", lit('"')) % 2 == 0
    )
    parse_error = when(
        is_well_formed, when(upper("fields.symbol") == "SYMBOL", "header")
    ).otherwise("malformed")
    raw_fields = {"ticker": col("fields.symbol")} | {
        name: col("fields")[name] for name in CSV_FIELDS[1:]
    }
    return _cast_bar_fields(parsed_df, raw_fields, parse_error)


LINE_PARSERS = {"json": parse_json_lines, "csv": parse_csv_lines}
