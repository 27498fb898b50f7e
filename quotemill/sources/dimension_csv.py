"""Read and write the asset dimension as a manually edited CSV file."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.values import null_if_empty
from quotemill.schemas import DIMENSION_COLUMNS, REF_ASSETS

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is not trimmed.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_dimension_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the dimension from a CSV file or folder, converting empty fields to null.

    Any Spark action fails on a mismatched header or a record with the wrong number of fields.
    """
    df = spark.read.schema(REF_ASSETS).csv(
        path, mode="FAILFAST", multiLine=True, enforceSchema=False, **_CSV_OPTIONS
    )
    return df.select(*(null_if_empty(name).alias(name) for name in DIMENSION_COLUMNS))


def write_dimension_csv(dimension_df: DataFrame, folder: str) -> None:
    """Export the dimension to a new folder, in the format that :func:`read_dimension_csv` reads."""
    dimension_df.select(*DIMENSION_COLUMNS).write.csv(
        folder, quoteAll=True, **_CSV_OPTIONS
    )
