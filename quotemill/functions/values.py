"""Safe conversions that return null for invalid input instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, nullif, when

DECIMAL_NUMBER_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
BIGINT_LIMIT = 2.0**63


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return col(column) if isinstance(column, str) else column


def number(column: Column | str) -> Column:
    """Cast to double, returning null for NaN and malformed strings."""
    return nanvl(as_column(column).try_cast("double"), lit(None))


def is_not_null_or_nan(column: Column | str) -> Column:
    """Return true unless null or NaN. The plain null check is pushed down to the Parquet scan."""
    return as_column(column).isNotNull() & number(column).isNotNull()


def whole_number(column: Column | str) -> Column:
    """Truncate toward zero to a bigint, returning null on NaN or overflow."""
    value = as_column(column).try_cast("double")
    return when((value >= -BIGINT_LIMIT) & (value < BIGINT_LIMIT), value.cast("bigint"))


def positive_or_null(column: Column | str) -> Column:
    """Return the value as a double if it is positive, otherwise null."""
    value = as_column(column)
    return when(value > 0, value.cast("double"))


def zero_if_null(column: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(column, lit(0))


def clip_symmetric(column: Column | str, limit: float) -> Column:
    """Clip the value to ``[-limit, limit]``, preserving nulls."""
    value = as_column(column)
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def parse_decimal(text: Column | str) -> Column:
    """Strictly parse a finite decimal with an optional exponent as a double, or return null.

    A plain cast would also accept padding, ``NaN``, ``Infinity``, hexadecimal and ``1d``.
    """
    text = as_column(text)
    value = text.try_cast("double")
    return when(
        text.rlike(DECIMAL_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value
    )


def null_if_empty(text: Column | str) -> Column:
    """Replace the empty string with null."""
    return nullif(as_column(text), lit(""))


def round_price(price: Column | str) -> Column:
    """Round the price to four decimal places, with ties away from zero."""
    return F.round(price, 4)
