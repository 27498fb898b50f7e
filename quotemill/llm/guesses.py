"""Estimate the guesses needed to crack a password using common patterns (Wheeler, 2016).

A value is segmented into words, dates, repeats, keyboard walks and brute-force spans. Costs are
base-10 logarithms of guess counts, so the minimum-cost segmentation is a shortest path over the
value's characters.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import cache
from typing import NamedTuple

import ahocorasick

# Common passwords and placeholders that are guessed first, in descending order of likelihood.
COMMON_PASSWORDS = (
    "password admin qwerty letmein welcome secret changeme example test login default root user "
    "guest master dragon monkey football baseball iloveyou sunshine princess shadow superman hello "
    "trustno1 freedom summer winter your token key here none null true false dummy redacted"
).split()
# The rows of a US keyboard, unshifted and shifted.
_KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_KEYBOARD_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
# Common leetspeak substitutions, mapped back to letters.
_LEET_TRANSLATION = str.maketrans("4@31!05$7", "aaeiiosst")

_KEY_POSITIONS = {
    key: (row, column)
    for rows in (_KEYBOARD_ROWS, _SHIFTED_KEYBOARD_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1)}
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
_GAP, _ANY_YEAR = "[-./_]?", "(?:19|20)?[0-9]{2}"
# Each date format, paired with the number of dates it can represent.
_DATE_PATTERNS = [
    (re.compile(f"(?=({date_format}))"), count)
    for date_format, count in (
        (_YEAR, 200),
        (_GAP.join([_YEAR, _MONTH, _DAY]), 200 * 366),
        (_GAP.join([_DAY, _MONTH, _ANY_YEAR]), 200 * 366),
        (_GAP.join([_MONTH, _DAY, _ANY_YEAR]), 200 * 366),
    )
]
# Repeats of longer units are scored separately. This raises the cost, so it never hides a secret.
MAX_REPEAT_UNIT_LENGTH = 32
_REPEAT_PATTERN = re.compile(rf"(.{{1,{MAX_REPEAT_UNIT_LENGTH}}}?)\1+", re.DOTALL)
# Each match after the first adds the cost of guessing which of the five pattern kinds it is.
CONCATENATION_COST = math.log10(5)


class PatternMatch(NamedTuple):
    """A matched span of a value, with its pattern kind and guess cost."""

    kind: str
    start: int
    end: int
    cost: float


class RankedDictionary:
    """A dictionary of lowercase words of any length, ranked by guess order."""

    def __init__(self, ranks: Mapping[str, int]):
        self._words = ahocorasick.Automaton()
        for word, rank in ranks.items():
            if len(word) >= 3:
                self._words.add_word(word, (len(word), rank))
        self._words.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield the start, end and rank of every dictionary word in ``text`` in a single pass."""
        for last_index, (length, rank) in (
            self._words.iter(text) if len(self._words) else ()
        ):
            yield last_index + 1 - length, last_index + 1, rank


def estimate_guess_cost(
    value: str, dictionary: RankedDictionary
) -> tuple[float, list[PatternMatch]]:
    """Return the minimum guess cost of ``value`` and the sequence of matches that achieves it.

    Two states are tracked per position: the cheapest segmentation that ends there, and the cheapest
    that ends in an extendable brute-force span. Runtime is therefore linear in the number of
    matches.
    """
    matches_by_end = defaultdict(list)
    for match in find_guessable_patterns(value, dictionary):
        matches_by_end[match.end].append(match)
    char_cost = brute_force_cost(value)
    min_costs = [-CONCATENATION_COST]
    backpointers = [None]
    span_cost = math.inf
    span_start = 0
    for end in range(1, len(value) + 1):
        if min_costs[end - 1] + CONCATENATION_COST < span_cost:
            span_cost = min_costs[end - 1] + CONCATENATION_COST
            span_start = end - 1
        span_cost += char_cost
        best = span_cost, (
            "brute_force",
            span_start,
            end,
            (end - span_start) * char_cost,
        )
        for match in matches_by_end.get(end, ()):
            best = min(
                best, (min_costs[match.start] + CONCATENATION_COST + match.cost, match)
            )
        min_costs.append(best[0])
        backpointers.append(best[1])
    matches, end = [], len(value)
    while end:
        matches.append(PatternMatch(*backpointers[end]))
        end = matches[-1].start
    return max(min_costs[-1], 0.0), matches[::-1]


def brute_force_cost(value: str) -> float:
    """Return the brute-force cost per character, based on the character classes in ``value``."""
    if re.fullmatch("[0-9a-f]+|[0-9A-F]+", value) and not value.isdigit():
        return math.log10(16)
    class_sizes = {"[a-z]": 26, "[A-Z]": 26, "[0-9]": 10, "[^a-zA-Z0-9]": 33}
    return math.log10(
        sum(n for pattern, n in class_sizes.items() if re.search(pattern, value)) or 1
    )


def find_guessable_patterns(
    value: str, dictionary: RankedDictionary
) -> Iterator[PatternMatch]:
    """Yield all dictionary word, date, repeat and keyboard walk matches in ``value``."""
    yield from _words(value, dictionary)
    for pattern, count in _DATE_PATTERNS:
        for match in pattern.finditer(value):
            yield PatternMatch("date", *match.span(1), math.log10(count))
    unit_cost = cache(lambda unit: estimate_guess_cost(unit, dictionary)[0])
    for match in _REPEAT_PATTERN.finditer(value):
        repeats = len(match[0]) / len(match[1])
        yield PatternMatch(
            "repeat", *match.span(), unit_cost(match[1]) + math.log10(repeats)
        )
    yield from _find_keyboard_walks(value)


def _words(value: str, dictionary: RankedDictionary) -> Iterator[PatternMatch]:
    # Replace the dotted capital I to preserve offsets: it is the only letter that gets longer
    # when lowercased.
    lower = value.replace("İ", "I").lower()
    length = len(value)
    reversed_matches = (
        (length - end, length - start, rank)
        for start, end, rank in dictionary.find(lower[::-1])
    )
    matches_by_multiplier = {
        1: dictionary.find(lower),
        2: reversed_matches,
        4: dictionary.find(lower.translate(_LEET_TRANSLATION)),
    }
    for multiplier, matches in matches_by_multiplier.items():
        for start, end, rank in matches:
            guesses = rank * multiplier * _count_case_variations(value[start:end])
            yield PatternMatch("word", start, end, math.log10(guesses))


def _count_case_variations(word: str) -> int:
    n_upper = sum(map(str.isupper, word))
    n_lower = sum(map(str.islower, word))
    if not n_upper:
        return 1
    if not n_lower or word.istitle():
        return 2
    return sum(
        math.comb(n_upper + n_lower, count)
        for count in range(1, min(n_upper, n_lower) + 1)
    )


def _find_keyboard_walks(value: str) -> Iterator[PatternMatch]:
    """Yield maximal runs of three or more adjacent keys.

    Each change of direction and each shifted key adds to the cost.
    """

    def key_offset(index: int) -> tuple[int, int] | None:
        if (
            index + 1 < len(value)
            and value[index] in _KEY_POSITIONS
            and value[index + 1] in _KEY_POSITIONS
        ):
            (row, column), (next_row, next_column) = (
                _KEY_POSITIONS[value[index]],
                _KEY_POSITIONS[value[index + 1]],
            )
            return (next_row - row, next_column - column)
        return None

    start, offsets = 0, []
    for index in range(len(value)):
        if key_offset(index) in _ADJACENT_KEY_OFFSETS:
            offsets.append(key_offset(index))
            continue
        if len(offsets) >= 2:
            n_turns = 1 + sum(a != b for a, b in zip(offsets, offsets[1:]))
            n_shifted = sum(
                key in "".join(_SHIFTED_KEYBOARD_ROWS)
                for key in value[start : index + 1]
            )
            cost = math.log10(
                len(_KEY_POSITIONS) / 2 * len(offsets)
            ) + n_turns * math.log10(len(_ADJACENT_KEY_OFFSETS))
            yield PatternMatch(
                "walk", start, index + 1, cost + n_shifted * math.log10(2)
            )
        start, offsets = index + 1, []
