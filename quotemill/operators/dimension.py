"""Lookups, upserts and SCD Type 2 history for the manually maintained asset dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct, when

from quotemill.functions.days import to_day
from quotemill.functions.values import null_if_empty
from quotemill.operators.ranking import first_per_group
from quotemill.operators.temporal import as_of_join, with_adjacent_value
from quotemill.schemas import ASSET_ATTRIBUTES, DIMENSION_COLUMNS
from quotemill.session import checkpoint

UNKNOWN = "unknown"


def get_ticker_attributes(dimension: DataFrame, *attributes: str) -> DataFrame:
    """Return each attribute's minimum non-empty value per ticker, so joins never fan out."""
    return dimension.groupBy("ticker").agg(
        *(F.min(null_if_empty(name)).alias(name) for name in attributes)
    )


def with_attribute(df: DataFrame, dimension: DataFrame, attribute: str) -> DataFrame:
    """Add a dimension attribute by ticker, defaulting to ``unknown`` if it is missing."""
    return df.join(
        get_ticker_attributes(dimension, attribute), "ticker", "left"
    ).fillna({attribute: UNKNOWN})


def with_sector(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add ``sector`` and drop tickers that have none."""
    return df.join(get_ticker_attributes(dimension, "sector").dropna(), "ticker")


def last_edits(edits: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest edit per ticker and ``group_cols``, breaking ties by highest edit ID."""
    return first_per_group(
        edits, ["ticker", *group_cols], [desc("edited_at"), desc("edit_id")]
    )


def apply_edits(dimension: DataFrame, latest_edits: DataFrame) -> DataFrame:
    """Apply upserts and deletes to all rows of each edited ticker, leaving the rest unchanged."""
    unchanged = dimension.join(latest_edits, "ticker", "left_anti")
    upserts = latest_edits.filter(col("edit_type") == "upsert")
    return unchanged.select(*DIMENSION_COLUMNS).union(
        upserts.select(*DIMENSION_COLUMNS)
    )


def build_version_history(edits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history, with one row per ticker version.

    A version is valid from its edit until the next attribute change or delete.
    """
    state = struct("edit_type", *ASSET_ATTRIBUTES)
    deduped_edits = checkpoint(last_edits(edits, "edited_at"))
    changes = checkpoint(
        with_adjacent_value(deduped_edits, "edited_at", state, "before").filter(
            ~state.eqNullSafe(col("before"))
        )
    )
    return (
        with_adjacent_value(
            changes, "edited_at", col("edited_at"), "valid_to", later=True
        )
        .filter(col("edit_type") == "upsert")
        .select(
            "ticker",
            col("edited_at").alias("valid_from"),
            "valid_to",
            col("valid_to").isNull().alias("is_current"),
            *ASSET_ATTRIBUTES,
        )
    )


def with_point_in_time_attributes(
    bars: DataFrame, dimension: DataFrame, edits: DataFrame, *attributes: str
) -> DataFrame:
    """Add the attribute values as of each bar's date, along with their ``origin``.

    ``origin`` is ``edit`` or ``deleted`` once the ticker has been edited. Before that, it is
    ``base`` if the ticker is in the dimension and ``none`` otherwise.
    """
    daily_edits = last_edits(edits.withColumn("date", to_day("edited_at")), "date")
    base_df = get_ticker_attributes(dimension, *attributes).select(
        "ticker", struct(*attributes).alias("base")
    )
    joined_df = as_of_join(
        bars, daily_edits.select("ticker", "date", "edit_type", *attributes), "edit"
    )
    is_upsert = col("edit.edit_type") == "upsert"
    is_unedited = col("edit").isNull()
    attribute_cols = [
        when(is_upsert, col("edit")[name])
        .when(is_unedited, col("base")[name])
        .alias(name)
        for name in attributes
    ]
    origin = (
        when(is_upsert, "edit")
        .when(~is_unedited, "deleted")
        .when(col("base").isNotNull(), "base")
        .otherwise("none")
    )
    return joined_df.join(base_df, "ticker", "left").select(
        *bars.columns, *attribute_cols, origin.alias("origin")
    )
