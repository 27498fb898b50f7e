"""Data marts: facts for one asset class, enriched with dimension attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotemill.schemas import ASSET_CLASSES

# Mart columns in output order, written as SQL expressions so that catalog views can reuse them.
_SUB_CLASS_EXPR = "nullif(sub_asset_class, '') AS sub_asset_class"
_MART_COLUMN_EXPRS = (
    "date",
    "round(close, 4) AS close_price",
    "volume",
    "ma_30 AS moving_average_30d",
    "ma_7 AS moving_average_7d",
    "substring_index(ticker, '-', 1) AS ticker_short",
    "sub_asset_class",
    "date_format(date, 'EEEE') AS day_of_week_name",
)


def filter_asset_class(facts: DataFrame, asset_class: str) -> DataFrame:
    """Filter facts on their own ``asset_class`` column, regardless of the dimension's class."""
    return facts.filter(col("asset_class") == asset_class)


def join_sub_class(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Left join ``sub_asset_class`` from the dimension on ``ticker``.

    Unmatched facts get null, and duplicate dimension keys produce one row per match. There is no
    broadcast hint: the dimension grows with the number of tickers, so Spark decides by its size.
    """
    return facts.join(dimension.selectExpr("ticker", _SUB_CLASS_EXPR), "ticker", "left")


def select_mart_columns(
    enriched_facts: DataFrame, leading_columns: Sequence[str] = ()
) -> DataFrame:
    """Select any ``leading_columns``, followed by the mart columns in output order."""
    return enriched_facts.selectExpr(*leading_columns, *_MART_COLUMN_EXPRS)


def build_class_mart(
    facts: DataFrame,
    dimension: DataFrame,
    asset_class: str,
    leading_columns: Sequence[str] = (),
) -> DataFrame:
    """Build one asset class's mart with close, volume, moving averages, sub-class and weekday."""
    return select_mart_columns(
        join_sub_class(filter_asset_class(facts, asset_class), dimension),
        leading_columns,
    )


def build_class_mart_sql(
    facts_table: str,
    dimension_table: str,
    asset_classes: Sequence[str],
    leading_columns: Sequence[str] = (),
) -> str:
    """Return :func:`build_class_mart` as SQL over several asset classes, for use in a view."""
    if not set(asset_classes) <= set(ASSET_CLASSES):
        raise ValueError(f"The asset classes are {ASSET_CLASSES}.")
    return f"""
        SELECT {", ".join([*leading_columns, *_MART_COLUMN_EXPRS])}
        FROM {facts_table} LEFT JOIN (SELECT ticker, {_SUB_CLASS_EXPR} FROM {dimension_table}) USING (ticker)
        WHERE asset_class IN ({", ".join(map(repr, asset_classes))})
    """
