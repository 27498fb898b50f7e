"""Data quality checks for the three published tables, run after a job and before downstream use."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    pmod,
    shiftright,
    struct,
    unix_date,
    when,
)

from quotemill.functions.values import is_not_null_or_nan, zero_if_null
from quotemill.schemas import ASSET_CLASSES

# An error indicates a fault in a job. A warning indicates an input issue that the jobs propagate.
ERROR = "error"
WARNING = "warning"


class _Check(NamedTuple):
    table_name: str
    check_name: str
    severity: str
    failures: Column


def _build_checks() -> list[_Check]:
    """Build the checks. Each counts failures over the output of :func:`_aggregate_per_ticker`."""
    dim_rows = zero_if_null("dimension_rows")
    has_ticker = col("ticker").isNotNull()
    unmatched_count = count_if(col("bars").isNotNull() & (dim_rows == 0))
    duplicate_count = count_if(has_ticker & (dim_rows > 1))
    expected_rows = zero_if_null(F.sum(col("mart_bars") * greatest(dim_rows, lit(1))))
    return [
        _Check("facts", "unique_bar", ERROR, F.sum(col("bars") - col("days"))),
        _Check("facts", "has_close", ERROR, F.sum("without_close")),
        _Check("facts", "known_class", ERROR, F.sum("of_unknown_class")),
        _Check("facts", "has_date", WARNING, F.sum("without_date")),
        _Check("facts", "positive_close", WARNING, F.sum("not_positive")),
        _Check("facts", "ticker_in_dimension", WARNING, unmatched_count),
        _Check("dimension", "has_ticker", WARNING, F.sum(when(~has_ticker, dim_rows))),
        _Check("dimension", "unique_ticker", WARNING, duplicate_count),
        _Check("mart", "row_count", ERROR, F.abs(F.sum("mart_rows") - expected_rows)),
    ]


def _aggregate_per_ticker(
    facts_df: DataFrame, dimension_df: DataFrame, asset_class: str
) -> DataFrame:
    """Aggregate fact and dimension counts per ticker.

    Distinct days are counted with a 64-bit bitmap, so each 64-day bucket shuffles as one row.
    """
    class_col = col("asset_class")
    day = unix_date("date")
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), zero_if_null(pmod(day, lit(64)))
    )
    buckets_df = facts_df.groupBy("ticker", shiftright(day, 6).alias("stretch")).agg(
        count("*").alias("bars"),
        bit_count(bit_or(bit)).alias("days"),
        count_if(~is_not_null_or_nan("close")).alias("without_close"),
        count_if(class_col.isNull() | ~class_col.isin(*ASSET_CLASSES)).alias(
            "of_unknown_class"
        ),
        count_if(col("date").isNull()).alias("without_date"),
        count_if(col("close") <= 0).alias("not_positive"),
        count_if(class_col == asset_class).alias("mart_bars"),
    )
    count_cols = buckets_df.drop("ticker", "stretch").columns
    fact_counts_df = buckets_df.groupBy("ticker").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    dim_counts_df = dimension_df.groupBy("ticker").agg(
        count("*").alias("dimension_rows")
    )
    return fact_counts_df.join(dim_counts_df, "ticker", "full")


def check_tables(
    facts_df: DataFrame,
    dimension_df: DataFrame,
    mart_df: DataFrame,
    asset_class: str = "crypto",
) -> DataFrame:
    """Return one row per check with its ``severity`` and number of ``failures``.

    Each table is scanned once. The row count check detects a mart that is stale relative to the
    fact or dimension table.
    """
    mart_count_df = mart_df.agg(count("*").alias("mart_rows"))
    results = (
        struct(
            lit(check.table_name).alias("table_name"),
            lit(check.check_name).alias("check_name"),
            lit(check.severity).alias("severity"),
            zero_if_null(check.failures).alias("failures"),
        )
        for check in _build_checks()
    )
    return (
        _aggregate_per_ticker(facts_df, dimension_df, asset_class)
        .unionByName(mart_count_df, allowMissingColumns=True)
        .agg(array(*results).alias("results"))
        .select(inline("results"))
    )
