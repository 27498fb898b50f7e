"""Row-level validation rules for landed data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, greatest, least, when

from quotemill.functions.values import BIGINT_LIMIT
from quotemill.operators.ingest import coerce_landing_types, has_value
from quotemill.schemas import PRICE_COLUMNS


def price_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition. A comparison with null is not a violation."""
    bar_date, volume = col("date"), col("volume")
    prices = [col(name) for name in PRICE_COLUMNS]
    return {
        "no_date": bar_date.isNull(),
        "future_date": bar_date >= col("ingestion_date"),
        "no_close": col("close").isNull(),
        "bad_price": least(*prices) <= 0,
        "bad_range": (greatest(*prices) > col("high")) | (least(*prices) < col("low")),
        "bad_volume": (volume < 0) | (volume >= BIGINT_LIMIT),
    }


def with_rule_violations(raw_df: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of violated rules.

    A row with no values represents a non-trading day and passes validation.
    """
    violations = (when(condition, name) for name, condition in price_rules().items())
    reasons = when(has_value(), concat_ws(",", *violations)).otherwise("")
    return coerce_landing_types(raw_df).withColumn("reasons", reasons)
