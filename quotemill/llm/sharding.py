"""Size-balanced sharding by longest-processing-time (LPT) scheduling of co-located row groups.

Groups are assigned in descending size order, each to the currently least loaded shard. Groups of
equal size are interchangeable, so the heap only needs a histogram of group sizes. That histogram
has fewer than sqrt(2 * bytes) rows, and the loads are identical to scheduling one group at a time.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, octet_length, pmod, struct, xxhash64

from quotemill.llm.columns import pack_row, text_digest, unpack_row, text_or_empty
from quotemill.operators.joins import broadcast_if_small, prepare_lookup_table
from quotemill.operators.ranking import with_position
from quotemill.session import checkpoint, create_local_df

# Bytes per record in addition to its text.
RECORD_OVERHEAD = 8
_PLAN_SCHEMA = pa.schema(
    [
        ("load", pa.int64()),
        ("shards", pa.list_(pa.int32())),
        ("ends", pa.list_(pa.int64())),
    ]
)


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group: Column | None = None,
    spread_repeats: bool = False,
) -> DataFrame:
    """Add each row's ``size`` in bytes, ``shard`` and ``slot`` (contiguous from 0 in each shard).

    Rows with the same ``group`` key, by default the text, are assigned to the same shard; null is a
    valid key. Shard loads differ by at most one group, so a group or text larger than the average
    load takes up most of its shard. Ties between equally loaded shards go to the lowest shard
    number. Slots are ordered by a hash of id and text, which shuffles each shard. Duplicate rows
    get adjacent slots, or are scattered across their shard with ``spread_repeats``.

    A null text is treated as empty, ids may be null, and some shards stay empty if there are too
    few groups. Existing columns with the output names are overwritten. Empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    rows = pack_row(
        docs,
        group=text_digest() if group is None else struct(group.alias("key")),
        size=octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD,
        draw=xxhash64("doc_id", text_or_empty()),
    )
    row_sizes = checkpoint(rows.drop("row"))
    group_shards = prepare_lookup_table(_assign_groups_to_shards(row_sizes, n_shards))

    # Number rows within hash buckets (stripes) so that no task has to sort an entire shard.
    stripe = pmod("draw", lit(math.isqrt(row_sizes.count()) + 1)).alias("stripe")
    stripe_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("stripe")
    ) - col("count")
    stripe_counts = (
        row_sizes.join(group_shards, "group").groupBy("shard", stripe).count()
    )
    if spread_repeats:
        stripe_counts = checkpoint(stripe_counts)
    offsets = prepare_lookup_table(
        stripe_counts.select("shard", "stripe", stripe_offset.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "stripe").orderBy("draw")
    )
    assigned = (
        rows.join(group_shards, "group")
        .select("*", stripe)
        .join(offsets, ["shard", "stripe"])
    )
    slot = col("before") + row_number - 1
    if spread_repeats:
        assigned = assigned.join(
            broadcast_if_small(_compute_strides(stripe_counts), n_shards), "shard"
        )
        slot = (slot.cast("decimal(18)") * col("stride") % col("slots")).cast("bigint")
    return unpack_row(assigned, size=col("size"), shard=col("shard"), slot=slot)


def write_shards(
    docs: DataFrame, path: str, n_shards: int, group: Column | None = None
) -> None:
    """Assign ``docs`` to shards and write them with :func:`write_assigned_shards`."""
    write_assigned_shards(assign_shards(docs, n_shards, group), path)


def write_assigned_shards(assigned: DataFrame, path: str) -> None:
    """Write rows to a new Parquet directory partitioned by ``shard``, each file sorted by slot."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def distribute_equal_size_groups(
    heap: list[tuple[int, int]], size: int, count: int
) -> dict[int, int]:
    """Greedily assign ``count`` equal-size groups to the least loaded shards.

    Updates the min-heap of ``(load, shard)`` in place and returns the number of groups assigned per
    shard. The least loaded shards are filled to a common level in one step, so the running time
    does not depend on ``count``.
    """
    least_loaded, level_sum = [], 0
    while (
        heap
        and len(least_loaded) < count
        and len(least_loaded) * (heap[0][0] // size) - level_sum < count
    ):
        least_loaded.append(heapq.heappop(heap))
        level_sum += least_loaded[-1][0] // size
    target_level, remainder = divmod(level_sum + count, len(least_loaded))
    allocation = {}
    for rank, (load, shard) in enumerate(
        sorted(least_loaded, key=lambda s: (s[0] % size, s[1]))
    ):
        allocation[shard] = target_level + (rank < remainder) - load // size
        heapq.heappush(heap, (load + allocation[shard] * size, shard))
    return allocation


def _compute_strides(stripe_counts: DataFrame) -> DataFrame:
    """Compute a ``stride`` per shard that is coprime to ``slots``, so it visits every slot.

    Strides are based on the golden ratio, which spreads consecutive rows most evenly.
    """
    shard_counts = stripe_counts.groupBy("shard").agg(F.sum("count")).collect()
    strides = []
    for shard, n_slots in shard_counts:
        candidates = range(round(n_slots * (3 - math.sqrt(5)) / 2), n_slots + 1)
        strides.append(
            (
                shard,
                n_slots,
                next(stride for stride in candidates if math.gcd(stride, n_slots) == 1),
            )
        )
    return create_local_df(
        stripe_counts.sparkSession, strides, "shard int, slots bigint, stride bigint"
    )


def _assign_groups_to_shards(row_sizes: DataFrame, n_shards: int) -> DataFrame:
    """Map each ``group`` to a ``shard`` based on its position among groups of equal load."""
    groups = checkpoint(row_sizes.groupBy("group").agg(F.sum("size").alias("load")))

    def schedule(histogram: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heap = [(0, shard) for shard in range(n_shards)]
        for batch in histogram:
            loads, counts = batch.to_pydict().values()
            allocations = [
                distribute_equal_size_groups(heap, load, count)
                for load, count in zip(loads, counts)
            ]
            ends = [list(accumulate(allocation.values())) for allocation in allocations]
            yield pa.record_batch(
                [loads, [list(allocation) for allocation in allocations], ends],
                _PLAN_SCHEMA,
            )

    histogram = (
        groups.groupBy("load").count().repartition(1).sortWithinPartitions(desc("load"))
    )
    plan = checkpoint(
        histogram.mapInArrow(
            schedule, "load bigint, shards array<int>, ends array<bigint>"
        )
    )
    shard_index = F.size(F.filter("ends", lambda end: end <= col("position")))
    return (
        with_position(groups, ["load"], ["group"])
        .join(broadcast_if_small(plan, plan.count() * n_shards), "load")
        .select("group", col("shards")[shard_index].alias("shard"))
    )
