"""Tiled pairwise comparison using block matrix products instead of materializing row pairs."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from quotemill.operators.joins import prepare_lookup_table

BLOCK_SIZE = 1_500

TileKernel = Callable[[pa.Table, pa.Table], pa.Table]


def get_tile_partition_count(spark: SparkSession) -> int:
    """Return the number of partitions to distribute tiles across.

    Tiles are small but compute-intensive, so adaptive query execution must not coalesce them.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def _count_blocks(df: DataFrame, key: str, side: str, block_size: int) -> DataFrame:
    return df.groupBy(key).agg(ceil(count("*") / block_size).alias(f"{side}_blocks"))


def _replicate_to_tiles(
    df: DataFrame, block_counts: DataFrame, key: str, side: str, other_side: str
) -> DataFrame:
    """Hash each row to one block of ``side`` and replicate it for every block of ``other_side``."""
    return (
        df.join(block_counts, key)
        .withColumn(f"{side}_block", pmod(xxhash64("ticker"), f"{side}_blocks"))
        .withColumn(
            f"{other_side}_block",
            explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)),
        )
        .drop("left_blocks", "right_blocks")
    )


def is_diagonal_tile(block: pa.Table) -> bool:
    """Check whether both sides of a tile are the same block, for use in self-join kernels."""
    return block["left_block"][0] == block["right_block"][0]


def compare_in_tiles(
    left: DataFrame,
    right: DataFrame | None,
    key: str,
    kernel: TileKernel,
    schema: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Apply ``kernel`` to each tile: a ``left`` block and a ``right`` block with the same ``key``.

    For each key, both sides are hashed on ``ticker`` into blocks of about ``block_size`` rows. This
    bounds task memory even for skewed keys, and only the kernel's output is materialized as rows.
    If ``right`` is None, ``left`` is compared with itself and each unordered pair of blocks is
    processed once. The inputs are read several times and should be checkpointed.
    """
    is_self_join = right is None
    right = left if is_self_join else right
    left_counts = _count_blocks(left, key, "left", block_size)
    block_counts = prepare_lookup_table(
        left_counts.join(_count_blocks(right, key, "right", block_size), key)
    )
    tile_keys = [key, "left_block", "right_block"]
    sides = [
        _replicate_to_tiles(left, block_counts, key, "left", "right"),
        _replicate_to_tiles(right, block_counts, key, "right", "left"),
    ]
    if is_self_join:
        sides = [side.filter(col("left_block") <= col("right_block")) for side in sides]
    num_partitions = get_tile_partition_count(left.sparkSession)
    # toDF gives each side distinct column references, avoiding ambiguity in a self-cogroup.
    left_tiles, right_tiles = (
        side.toDF(*side.columns)
        .repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys)
        for side in sides
    )
    return left_tiles.cogroup(right_tiles).applyInArrow(kernel, schema)
