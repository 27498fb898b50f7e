"""Test pattern detection on known examples, and guess costs against all possible segmentations.

All keys and passwords are fake.
"""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from quotemill.llm.guesses import (
    CONCATENATION_COST,
    RankedDictionary,
    brute_force_cost,
    estimate_guess_cost,
    find_guessable_patterns,
)

RANKED_DICTIONARY = RankedDictionary({"password": 1, "summer": 20, "dragon": 100})
HEX_SECRET = "9f3c71d0b2a84e65c1f7093ad8b6e254"
FAKE_ACCESS_KEY = "AKIA" + "MADEUP234567"


@pytest.mark.parametrize(
    "value, kinds",
    [
        ("P@ssw0rd", ["word"]),
        ("nogard", ["word"]),
        ("Summer24/12/1987", ["word", "date"]),
        ("zxcvbnm,.dragon", ["walk", "word"]),
        ("x9x9x9x9x9", ["repeat"]),
        ("dragon#k7Z2001", ["word", "brute_force", "date"]),
        ("", []),
    ],
)
def test_min_cost_segmentation_has_expected_patterns(value, kinds):
    assert [
        match.kind for match in estimate_guess_cost(value, RANKED_DICTIONARY)[1]
    ] == kinds


def test_guess_cost_matches_hand_computed_value():
    assert estimate_guess_cost("Dragon1987", RANKED_DICTIONARY)[0] == pytest.approx(
        math.log10(100 * 2 * 5 * 200)
    )


@given(
    st.lists(
        st.sampled_from(["summer", "1987", "asdf", "aa", "Z", "#", "7"]), max_size=4
    )
)
def test_guess_cost_is_minimal_over_all_segmentations(parts):
    value = "".join(parts)[:12]
    matches = list(find_guessable_patterns(value, RANKED_DICTIONARY))
    cost_per_char = brute_force_cost(value)

    def enumerate_costs(start):
        if start == len(value):
            return [-CONCATENATION_COST]
        steps = [
            (end, (end - start) * cost_per_char)
            for end in range(start + 1, len(value) + 1)
        ]
        steps += [(match.end, match.cost) for match in matches if match.start == start]
        return [
            CONCATENATION_COST + cost + rest
            for end, cost in steps
            for rest in enumerate_costs(end)
        ]

    assert estimate_guess_cost(value, RANKED_DICTIONARY)[0] == pytest.approx(
        max(min(enumerate_costs(0)), 0)
    )


@given(
    st.lists(st.sampled_from(["summer", "Dragon", "1987", "aa", "İ", "#"]), max_size=6)
)
def test_empty_dictionary_never_lowers_guess_cost(parts):
    value = "".join(parts)
    assert (
        estimate_guess_cost(value, RankedDictionary({}))[0]
        >= estimate_guess_cost(value, RANKED_DICTIONARY)[0] - 1e-9
    )


def test_matches_long_dictionary_words():
    word = "donaudampfschifffahrtsgesellschaftskapitaen"
    assert estimate_guess_cost(word, RankedDictionary({word: 100}))[0] == pytest.approx(
        2
    )
