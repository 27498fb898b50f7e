"""Test that repairs match an exhaustive search, however a conversation is segmented.

All chat turns are synthetic, and many are deliberately malformed.
"""

import random
import re
from collections import defaultdict
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from quotemill.llm import conversations
from quotemill.llm.conversations import repair_conversations, repair_report
from quotemill.llm.tables import SCHEMAS
from quotemill.llm.turn_edits import (
    FINISHED,
    START,
    find_min_cost_edits,
    crossings,
    merge_crossings,
    find_segment_entry_states,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm.brute_force import find_best_repair, repair_conversation
from tests.llm.corpus import CONFLICTING_COLUMNS

shapes = st.tuples(st.sampled_from("suuaat"), st.sampled_from("---tbd"))


def make_turns_df(spark, rows):
    records = (dict(zip(("conv_id", "turn", "role", "text"), row)) for row in rows)
    return make_df(spark, SCHEMAS["conversations"], records).repartition(3)


def spelled(turns):
    return "".join(initial for initial, _ in turns), "".join(
        fault for _, fault in turns
    )


@settings(deadline=None, max_examples=40)
@given(st.lists(shapes, max_size=3))
def test_min_cost_edits_match_exhaustive_search(turns):
    inserts = [
        (2 * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    choices = [inserts]
    for initial, fault in turns:
        penalty = fault == "t"
        keep_or_relabel = [
            (penalty, "K", initial),
            (2 + penalty, "R", "u"),
            (2 + penalty, "R", "a"),
        ]
        choices += [
            [(3, "D", ""), *(keep_or_relabel if fault in "-t" else [])],
            inserts,
        ]
    candidates = (zip(*edits) for edits in product(*choices))
    valid = [
        (sum(c), "".join(a))
        for c, a, r in candidates
        if re.fullmatch("(s?(ua)+)?", "".join(r))
    ]
    assert find_min_cost_edits(*spelled(turns), FINISHED)[START] == min(valid)


@settings(deadline=None, max_examples=300)
@given(st.lists(shapes, min_size=1, max_size=30), st.integers(1, 7))
def test_segmented_repair_matches_unsegmented_repair(turns, size):
    segments = [spelled(turns[i : i + size]) for i in range(0, len(turns), size)]
    weights = [
        crossings(*segment, n == len(segments)) for n, segment in enumerate(segments, 1)
    ]
    states = [*find_segment_entry_states(weights), FINISHED]
    edits = [
        find_min_cost_edits(*segment, states[n + 1])[states[n]]
        for n, segment in enumerate(segments)
    ]
    costs, audits = zip(*edits)
    unsegmented = find_min_cost_edits(*spelled(turns), FINISHED)[START]
    assert (
        (sum(costs), "".join(audits))
        == unsegmented
        == find_best_repair(*spelled(turns))[:2]
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(shapes, min_size=1, max_size=40), st.integers(1, 3), st.integers(1, 5))
def test_grouping_segments_preserves_entry_states(turns, size, fan_in):
    segments = [spelled(turns[i : i + size]) for i in range(0, len(turns), size)]
    weights = [
        crossings(*segment, n == len(segments)) for n, segment in enumerate(segments, 1)
    ]
    groups = [weights[i : i + fan_in] for i in range(0, len(weights), fan_in)]
    outer = [
        *find_segment_entry_states([merge_crossings(group) for group in groups]),
        FINISHED,
    ]
    inner = [
        find_segment_entry_states(group, outer[n], outer[n + 1])
        for n, group in enumerate(groups)
    ]
    assert sum(inner, []) == find_segment_entry_states(weights)


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief"),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Good day."),
        (1, 5, "user", "Bye!\n"),
        (1, 6, "assistant", " \t"),
    ]
    turns_df = make_turns_df(spark, rows)
    # KKDRKDI also costs 11, but loses the lexicographic tie-break.
    assert repair_report(turns_df).first()[:-1] == (1, 2, 1, 1, 1, 3, 11, "KKDIKRD")
    assert collect_sorted_rows(repair_conversations(turns_df)) == [
        (1, 0, "system", "Be brief", "K", 0),
        (1, 1, "user", "Hello?", "K", 1),
        (1, 2, "assistant", "", "I", None),
        (1, 3, "user", "Good day.", "K", 2),
        (1, 4, "assistant", "Bye!\n", "R", 5),
    ]


@pytest.mark.parametrize("segment_turns", [3, 512])
def test_handles_malformed_rows_and_skewed_conversation(spark, flaky, segment_turns):
    rng = random.Random(0)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "agent",
        "tool",
        "User",
        "😀",
        "\n",
        "",
        None,
    ]
    texts = [None, "", " \n\v", "Again.", "Again.", "\xa0", "Fine! \r\n", "é?" * 50_000]

    def make_turn(conv_id, size):
        number = rng.choice([None, *[rng.randrange(-2, 2 * size)] * 9])
        text = rng.choice(
            [rng.choice(texts[:-1]), *[f"{rng.random()}."] * 2, f"{number}"]
        )
        return conv_id, number, rng.choice(roles), text

    sizes = {None: 5, -1: 700} | {n: 1 + n % 9 for n in range(80)}
    rows = [
        make_turn(conv_id, size) for conv_id, size in sizes.items() for _ in range(size)
    ]
    rows += [*rows[:8], (99, None, "user", texts[-1]), (100, 0, None, None)]
    grouped = defaultdict(list)
    for conv_id, *row in rows:
        grouped[conv_id].append(row)
    expected = {
        conv_id: repair_conversation(turns) for conv_id, turns in grouped.items()
    }

    conflicting_cols = [
        *CONFLICTING_COLUMNS,
        "conversation",
        "segment",
        "position",
        "audit",
        "cost",
    ]
    turns_df = make_turns_df(spark, rows)
    report_df = repair_report(
        turns_df.select("*", *(lit(1).alias(n) for n in conflicting_cols)),
        segment_turns,
    )
    assert {row[0]: row[1:] for row in report_df.collect()} == {
        n: e[0] for n, e in expected.items()
    }
    repaired = repair_conversations(flaky(turns_df), segment_turns).collect()
    assert sorted((row[:4] for row in repaired), key=str) == sorted(
        (
            (n, i, *turn)
            for n, (_, turns) in expected.items()
            for i, turn in enumerate(turns)
        ),
        key=str,
    )


def test_long_turns_are_segmented_by_bytes_and_merged_across_levels(spark, monkeypatch):
    monkeypatch.setattr(conversations, "SEGMENT_BYTES", 200)
    monkeypatch.setattr(conversations, "FAN_IN", 3)
    rng = random.Random(1)
    roles = ["user", "assistant"] * 3 + ["system", "tool"]

    def make_turn(number):
        suffix = rng.choice(["", f"{number}", f"{number}."])
        text = "é" * rng.choice([0, 3, 3, 60, 400]) + suffix
        return rng.choice([None, *[2 * number] * 9]), rng.choice(roles), text

    long_turns = [(n, "user", f"{n}" * 200) for n in range(4)]
    grouped = {
        1: [make_turn(n) for n in range(150)],
        2: long_turns,
        3: [(0, "user", "Hi.")],
    }
    turns_df = make_turns_df(
        spark, [(n, *row) for n, turns in grouped.items() for row in turns]
    )
    expected = {
        conv_id: repair_conversation(turns) for conv_id, turns in grouped.items()
    }

    segments_df = conversations._repair_segments(turns_df, 8)
    assert (
        collect_sorted_rows(
            segments_df.filter("conversation.conv_id = 2"), F.size("turns")
        )
        == [(1,)] * 4
    )
    assert all(
        len("".join(texts[:-1]).encode()) < 200
        for (texts,) in collect_sorted_rows(segments_df, "turns.text")
    )
    assert collect_sorted_rows(repair_report(turns_df, 8)) == [
        (n, *e[0]) for n, e in expected.items()
    ]
    assert collect_sorted_rows(
        repair_conversations(turns_df, 8), "conv_id", "turn", "role", "text"
    ) == [
        (n, i, *turn)
        for n, (_, turns) in expected.items()
        for i, turn in enumerate(turns)
    ]


def test_empty_input_gap_overflow_and_invalid_segment_size(spark):
    empty_df = make_turns_df(spark, [])
    assert (
        repair_report(empty_df).collect()
        == repair_conversations(empty_df).collect()
        == []
    )
    overflow_df = make_turns_df(
        spark, [(1, -(2**63), "user", "Hi."), (1, 2**63 - 1, "assistant", "Hi.")]
    )
    assert collect_sorted_rows(repair_report(overflow_df), "gaps", "audit") == [
        (None, "KK")
    ]
    with pytest.raises(ValueError, match="one turn"):
        repair_report(empty_df, 0)
