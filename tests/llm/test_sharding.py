"""Test that shard loads match sequential greedy scheduling and that slots are contiguous."""

import heapq
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from quotemill.llm.sharding import (
    assign_shards,
    distribute_equal_size_groups,
    write_shards,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpus import documents, generate_text


def reference_shard_loads(sizes, n_shards):
    heap = [(0, shard) for shard in range(n_shards)]
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))
    return {shard: load for load, shard in heap if load}


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 40), max_size=8),
    st.integers(1, 9),
)
def test_bulk_assignment_matches_sequential_assignment(histogram, n_shards):
    heap = [(0, shard) for shard in range(n_shards)]
    loads = Counter()
    for size, count in sorted(histogram.items(), reverse=True):
        for shard, n_assigned in distribute_equal_size_groups(
            heap, size, count
        ).items():
            loads[shard] += n_assigned * size
    assert +loads == reference_shard_loads(Counter(histogram).elements(), n_shards)


def test_assign_shards_matches_greedy_scheduling(spark):
    texts = (
        [generate_text(n, n % 11) for n in range(300)]
        + ["é"] * 150
        + [None, generate_text("long", 50_000)]
    )
    ids = [None, None, 7, 7, *range(296), *[9] * 150, 1_000, 1_001]
    assignments = assign_shards(documents(spark, texts, ids), 5).collect()
    group_sizes = Counter()
    group_shards = defaultdict(set)
    loads = Counter()
    slots = defaultdict(list)
    for row in assignments:
        assert row.size == len((row.text or "").encode()) + 8
        group_sizes[row.text or ""] += row.size
        group_shards[row.text or ""].add(row.shard)
        loads[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert len(assignments) == len(texts)
    assert loads == reference_shard_loads(group_sizes.values(), 5)
    assert all(len(shards) == 1 for shards in group_shards.values())
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


def test_write_shards_keeps_all_rows_with_custom_group_column(spark, tmp_path):
    docs = documents(spark, ["aaaa", "b", "c", "dd"], sources=["x", None, None, "y"])
    write_shards(docs, str(tmp_path / "shards"), 4, group=col("source"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df, "text", "shard") == [
        ("aaaa", 1),
        ("b", 0),
        ("c", 0),
        ("dd", 2),
    ]
    with pytest.raises(ValueError, match="one shard"):
        assign_shards(docs, 0)


def test_spread_repeats_keeps_duplicates_non_adjacent(spark):
    ids = [n for n in range(200) for _ in range(1 + n % 4)]
    docs = documents(spark, [generate_text(n, 5) for n in ids], ids)
    assignments = collect_sorted_rows(
        assign_shards(docs, 3, spread_repeats=True), "shard", "slot", "doc_id"
    )
    row_counts = Counter(shard for shard, *_ in assignments)
    assert [row[:2] for row in assignments] == [
        (n, slot) for n in range(3) for slot in range(row_counts[n])
    ]
    assert all(
        row[2] != next_row[2] for row, next_row in zip(assignments, assignments[1:])
    )
