"""Find the minimum-cost edits that make a sequence of turns match the roles ``(s?(ua)+)?``.

This is a shortest-path search over a graph whose nodes are (turn, pattern state) pairs. Each path
weight is packed into one big integer. The high digits hold the cost, and a fixed number of low
digits hold the audit string (the edit codes), left-aligned and zero-padded. The smallest integer
is therefore the minimum-cost path, with ties broken by the ASCII order of the audit string. The
audit string is decoded directly from the weight, so no traceback is needed.
"""

from collections.abc import Sequence
from itertools import product

SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"
# Pattern states: at the start, or after a system, user or assistant turn.
STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# Sentinel end state: the conversation ends here and must match the full pattern.
FINISHED = -1

# Delete, insert, keep and rerole are the octal digits 1 to 4, in ASCII order.
_DELETE, _INSERT, _KEEP, _REROLE = range(1, 5)
_DIGIT_TO_EDIT_CODE = str.maketrans("1234", "DIKR", "0")
_EDIT_COSTS = {_DELETE: 3, _INSERT: 2, _KEEP: 0, _REROLE: 2}
_DIGIT_BITS = 3
# In the search across segments, each digit packs a segment's audit rank and then its exit state.
_WAYS, _SEGMENT_BITS = len(STATES) ** 2, 6
# Per state, the initial of the expected role and the next state.
_EXPECTED_TRANSITIONS = (
    ("u", AFTER_USER),
    ("u", AFTER_USER),
    ("a", AFTER_ASSISTANT),
    ("u", AFTER_USER),
)


def find_min_cost_edits(
    initials: str, faults: str, end_state: int
) -> tuple[tuple[int, str] | None, ...]:
    """Return the cost and audit string of the best path from each state to ``end_state``.

    An entry is None if there is no such path. ``initials`` and ``faults`` have one character per
    turn. An insert belongs to the turn that it precedes, so only a path to :data:`FINISHED` can
    end in one. Two consecutive inserts would only form a cycle, so an audit string has at most two
    edit codes per turn, plus two at the end.
    """
    audit_bits = _DIGIT_BITS * (2 * len(faults) + 2)
    audit_mask = (1 << audit_bits) - 1
    unreachable = (8 * len(faults) + 8) << audit_bits

    def prepend_edit(edit: int, suffix: int, penalty: int = 0) -> int:
        cost = (suffix >> audit_bits) + _EDIT_COSTS[edit] + penalty
        return (
            cost << audit_bits
            | (edit << audit_bits | suffix & audit_mask) >> _DIGIT_BITS
        )

    if end_state == FINISHED:
        weights = [
            0,
            prepend_edit(_INSERT, prepend_edit(_INSERT, 0)),
            prepend_edit(_INSERT, 0),
            0,
        ]
    else:
        weights = [0 if state == end_state else unreachable for state in STATES]
    for initial, fault in zip(reversed(initials), reversed(faults)):
        best, penalty = [
            prepend_edit(_DELETE, suffix) for suffix in weights
        ], fault == TRUNCATED
        if fault not in (BLANK, DUPLICATE):
            for state, (expected_initial, next_state) in enumerate(
                _EXPECTED_TRANSITIONS
            ):
                edit = _KEEP if initial == expected_initial else _REROLE
                best[state] = min(
                    best[state], prepend_edit(edit, weights[next_state], penalty)
                )
            if initial == "s":
                best[START] = min(
                    best[START], prepend_edit(_KEEP, weights[AFTER_SYSTEM], penalty)
                )
        weights = [
            min(weight, prepend_edit(_INSERT, best[target]))
            for weight, (_, target) in zip(best, _EXPECTED_TRANSITIONS)
        ]
    return tuple(
        (
            (
                weight >> audit_bits,
                f"{weight & audit_mask:o}".translate(_DIGIT_TO_EDIT_CODE),
            )
            if weight < unreachable
            else None
        )
        for weight in weights
    )


def crossings(initials: str, faults: str, is_last: bool) -> list[int | None]:
    """Return the best path weight across a conversation segment for each (start, end) state pair.

    Each audit string is reduced to a single digit, its rank among the sixteen pairs. All of them
    end with the segment's last turn, so none is a prefix of another and their order does not
    depend on later segments.
    """
    end_states = [FINISHED] * len(STATES) if is_last else STATES
    return _encode_ranked_costs(
        [find_min_cost_edits(initials, faults, end_state) for end_state in end_states]
    )


def merge_crossings(segments: list[list[int | None]]) -> list[int | None]:
    """Merge the :func:`crossings` of consecutive segments into those of one combined segment."""
    return _encode_ranked_costs(
        [_find_min_cost_paths(segments, end_state) for end_state in STATES]
    )


def find_segment_entry_states(
    segments: list[list[int | None]],
    start_state: int = START,
    end_state: int = FINISHED,
) -> list[int]:
    """Return the state in which the best path enters each segment, given its :func:`crossings`."""
    # A conversation's last segment has the same weights for every end state, so any one will do.
    _, digits = _find_min_cost_paths(
        segments, START if end_state == FINISHED else end_state
    )[start_state]
    positions = range(len(segments) - 1, 0, -1)
    return [
        start_state,
        *((digits >> _SEGMENT_BITS * position) % len(STATES) for position in positions),
    ]


def _encode_ranked_costs(
    paths_by_end: list[Sequence[tuple | None]],
) -> list[int | None]:
    """Pack each path's cost and audit rank into one integer, ordered by start and end state."""
    paths = [
        paths_by_start[start_state]
        for start_state in STATES
        for paths_by_start in paths_by_end
    ]
    audits = sorted({path[1] for path in paths if path})
    return [path and path[0] * _WAYS + audits.index(path[1]) for path in paths]


def _find_min_cost_paths(
    segments: list[list[int | None]], end_state: int
) -> list[tuple[int, int] | None]:
    """Run the :func:`find_min_cost_edits` search over segments, returning costs and path digits."""
    cost_unit = 1 << _SEGMENT_BITS * len(segments)
    weights = {end_state: 0}
    for position, segment in enumerate(reversed(segments)):
        best = {}
        for (start_state, next_state), ranked_cost in zip(
            product(STATES, STATES), segment
        ):
            if ranked_cost is not None and next_state in weights:
                cost, rank = divmod(ranked_cost, _WAYS)
                digit = rank * len(STATES) + next_state
                weight = (
                    weights[next_state]
                    + cost * cost_unit
                    + (digit << _SEGMENT_BITS * position)
                )
                best[start_state] = min(best.get(start_state, weight), weight)
        weights = best
    return [
        divmod(weights[start_state], cost_unit) if start_state in weights else None
        for start_state in STATES
    ]
