"""Test suffix arrays, maximal repeats and passage removal against brute-force substring search."""

import hashlib
import random
from collections import defaultdict
from itertools import accumulate, pairwise
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from quotemill.llm import queries, repeated_passages
from quotemill.llm.anchors import PartitionSizes
from quotemill.llm.repeated_passages import maximal_repeats, remove_repeated_passages
from quotemill.llm.suffix_arrays import SuffixIndex
from quotemill.llm.tables import read_corpus_table
from tests.builders import collect_sorted_rows
from tests.llm.brute_force import without_repeats
from tests.llm.corpus import collect_by_id, documents, edited, generate_text

TINY_SIZES = PartitionSizes(
    piece=150, chunk=6_000, bucket=20_000, part=3_000, fan_out=4
)
two_letter_texts = st.lists(
    st.text("ab", max_size=24).map(str.encode), min_size=1, max_size=4
)


@given(two_letter_texts)
def test_suffix_and_lcp_arrays_match_brute_force(strings):
    index = SuffixIndex.of(strings)
    suffixes = [index.symbols[pos:].tolist() for pos in index.suffixes]
    assert suffixes == sorted(
        index.symbols[pos:].tolist() for pos in range(len(index.symbols))
    )
    assert index.common.tolist() == [
        0,
        *map(len, map(commonprefix, pairwise(suffixes))),
    ]


@given(two_letter_texts, st.integers(1, 4))
def test_finds_every_maximal_repeat_with_all_occurrences(strings, min_length):
    occurrences = defaultdict(list)
    left_contexts = defaultdict(set)
    right_contexts = defaultdict(set)
    for string_id, data in enumerate(strings):
        for start in range(len(data)):
            for end in range(start + min_length, len(data) + 1):
                occurrences[data[start:end]].append((string_id, start))
                left_contexts[data[start:end]].add(data[start - 1 : start] or string_id)
                right_contexts[data[start:end]].add(data[end : end + 1] or string_id)
    index, actual = SuffixIndex.of(strings), []
    for length, first, stop in index.maximal_repeats(min_length):
        positions = sorted(index.suffixes[first:stop])
        locations = [
            (index.owners[pos], pos - index.starts[index.owners[pos]])
            for pos in positions
        ]
        actual.append((index.spelled(positions[0], length), locations))
    assert sorted(actual) == sorted(
        (data, locations)
        for data, locations in occurrences.items()
        if len(left_contexts[data]) > 1 < len(right_contexts[data])
    )


def assert_matches_brute_force(spark, texts, ids, *settings):
    docs = documents(spark, texts, ids, sources=list(map(str, range(len(texts)))))
    rows = sorted(
        remove_repeated_passages(docs, *settings).collect(), key=lambda r: int(r.source)
    )
    expected = list(without_repeats(list(zip(ids, texts)), *settings[:1]))
    assert [(list(map(tuple, row.removed)), row.kept_bytes) for row in rows] == expected
    return rows


def test_handles_length_boundaries_and_edge_case_rows(spark):
    passage = generate_text("passage", 30)
    long_text = generate_text("long", 20_000)
    cases = [
        (5, f"{passage[:50]}#{passage[100:149]}#{passage[160:220]}{passage[:60]}"),
        (-3, passage),
        (6, passage[:30]),
        (7, passage[30:60]),
        (8, generate_text("own", 10) * 3),
        (8, generate_text("own", 12)),
        (None, generate_text("own", 12)),
        (None, generate_text("nobody's", 12)),
        (None, generate_text("nobody's", 12)),
        (9, f"é{passage[::-1]}é"),
        (10, f"ĩ{passage[::-1]}è!"),
        (11, long_text),
        (12, edited(long_text, 0, 40)),
        (13, " " * 70_000),
        (1, " " * 50),
        (14, None),
        (15, ""),
    ]
    ids, texts = zip(*cases)
    rows = assert_matches_brute_force(spark, texts, ids)
    assert rows[0].text == f"#{passage[100:149]}#"
    assert (rows[10].kept_bytes, rows[10].text) == (b"\xc4\xa8!", "!")
    assert [row.text for row in rows[-4:]] == ["", " " * 50, None, ""]
    with pytest.raises(ValueError, match="one byte"):
        remove_repeated_passages(documents(spark, []), 0)


def test_drops_only_characters_overlapping_removed_byte_ranges(spark):
    """The U+FFFD replacement characters are intentional and simulate text corrupted upstream."""
    rng = random.Random(0)
    texts = ["".join(rng.choices("aéèĩ€₭😀😁\ufffd", k=12)) for _ in range(60)]
    rows = assert_matches_brute_force(spark, texts, range(len(texts)), 7)
    for text, row in zip(texts, rows):
        removed_offsets = {
            offset for start, end in row.removed for offset in range(start, end)
        }
        byte_ranges = pairwise(
            accumulate((len(char.encode()) for char in text), initial=0)
        )
        assert row.text == "".join(
            c
            for c, bounds in zip(text, byte_ranges)
            if removed_offsets.isdisjoint(range(*bounds))
        )
    assert sum(len(row.text.encode()) < len(row.kept_bytes) for row in rows) > 10


def test_skewed_input_is_split_into_small_partitions_without_missing_repeats(
    spark, monkeypatch
):
    rng = random.Random(0)
    original = generate_text("original", 40)
    max_part_sizes = []
    texts = [edited(original, n % 50, n % 3) for n in range(120)] + ["ab" * 2_000] * 2
    texts += [
        f"{generate_text(n % 70, 2)} {generate_text('phrase', 5)} {generate_text(-n % 9, 2)}"
        for n in range(150)
    ]
    original_in_parts = repeated_passages._in_parts

    def record_part_sizes(*args):
        if (parts := original_in_parts(*args)) is not None:
            part_sizes = parts.groupBy("part").agg(F.sum(octet_length("bytes")))
            max_part_sizes.append(max(size for _, size in part_sizes.collect()))
        return parts

    monkeypatch.setattr(repeated_passages, "_in_parts", record_part_sizes)
    assert_matches_brute_force(
        spark, texts, [rng.randrange(200) for _ in texts], 50, TINY_SIZES
    )
    assert len(max_part_sizes) >= 2 and max(max_part_sizes) < 5 * TINY_SIZES.part


def test_maximal_repeats_lists_every_containing_document(spark):
    passage = generate_text("passage", 10)
    longer_passage = generate_text("passage", 14)
    texts = [
        f"a{longer_passage}b",
        f"cc{passage}!",
        f"eee{longer_passage}f",
        generate_text("alone", 8) * 2,
        None,
    ]
    repeats_df = maximal_repeats(documents(spark, texts))
    assert collect_sorted_rows(repeats_df, "length", "doc_id", "start") == [
        *((len(passage), n, n + 1) for n in range(3)),
        *((len(longer_passage), n, n + 1) for n in (0, 2)),
    ]
    assert repeats_df.select("repeat").distinct().count() == 2


def test_query_matches_brute_force(spark, data_dir):
    docs = (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = collect_by_id(queries.repeated_passage_removal(spark, data_dir))
    assert len(rows) == len(docs)
    for (doc_id, text), (removed_ranges, kept_bytes) in zip(
        docs, without_repeats(docs)
    ):
        n_bytes = len((text or "").encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        assert rows[doc_id] == (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(removed_ranges),
            digest,
        )
