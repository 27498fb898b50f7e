"""Top-N rows, exact positions, ranks and medians for groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from quotemill.operators.joins import prepare_lookup_table
from quotemill.session import checkpoint


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``place``.

    Spark plans this as a window group limit on both sides of the shuffle, so each map task emits
    at most ``limit`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group. Null is treated as a regular key value."""
    return top_per_group(df, group_by, order_by, 1).drop("place")


def with_position(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position`` (0-based within the group), ``group_size`` and ``slice`` (partition ID).

    Range partitioning splits large groups into slices, one per partition. A row's position is its
    index within its slice plus the sizes of the preceding slices, so only the slice sizes are
    shuffled to a single task. The sorted rows are checkpointed because recomputing them could
    change the partition boundaries.

    ``order_by`` should be unique within a group, since tied rows stay in the same slice. Range
    partitioning evaluates ``df`` an extra time to sample it, so checkpoint inputs that are small
    but expensive to compute.
    """
    sorted_df = checkpoint(
        df.repartitionByRange(*group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .withColumns(
            {"slice": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    ).withColumn("group_key", struct(lit(0), *group_by))
    group_window = Window.partitionBy("group_key")
    preceding_row_count = F.sum("size").over(group_window.orderBy("slice")) - col(
        "size"
    )
    slice_offsets = (
        sorted_df.groupBy("group_key", "slice")
        .agg(count("*").alias("size"), F.min("serial").alias("first_serial"))
        .select(
            "group_key",
            "slice",
            (preceding_row_count - col("first_serial")).alias("shift"),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    position = (col("serial") + col("shift")).alias("position")
    return sorted_df.join(
        prepare_lookup_table(slice_offsets), ["group_key", "slice"]
    ).select(*df.columns, position, "group_size", "slice")


def with_descending_rank(
    df: DataFrame, group_by: Sequence[str], value_col: str, row_key: str
) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows in the group with a greater value.

    Null values get a null rank. ``row_key`` must be unique within a group; it lets a large set of
    tied rows span several partitions.
    """
    positioned_df = with_position(df, group_by, [desc(value_col), row_key]).withColumn(
        "tie", struct(*group_by, value_col)
    )
    ranks = (
        positioned_df.filter(col(value_col).isNotNull())
        .groupBy("tie", "slice")
        .agg(F.min("position").alias("first"))
        .withColumn("rank", F.min("first").over(Window.partitionBy("tie")) + 1)
    )
    return positioned_df.join(ranks, ["tie", "slice"], "left").select(
        *df.columns, "rank"
    )


def is_median_position(position: Column, group_size: Column) -> Column:
    """Check whether a 0-based ``position`` is one of the group's one or two middle positions."""
    return F.abs(2 * position + 1 - group_size) <= 1


def with_median_values(
    df: DataFrame, group_by: Sequence[str], value_col: str, row_key: str
) -> DataFrame:
    """Add ``middle``: ``value_col`` on the one or two middle rows of each group, otherwise null.

    ``avg("middle")`` then gives the exact median and can be computed alongside other aggregates.
    Unlike ``F.median``, this never collects a group's values in one task. Null values are ignored.
    """
    flagged_df = df.withColumn("has_value", col(value_col).isNotNull())
    positioned_df = with_position(
        flagged_df, [*group_by, "has_value"], [value_col, row_key]
    )
    middle_value = when(
        is_median_position(col("position"), col("group_size")), col(value_col)
    )
    return positioned_df.select(*df.columns, middle_value.alias("middle"))
