"""Brute-force reference implementations that follow each operator's definition, ignoring cost."""

import hashlib
import re
from collections import defaultdict
from functools import cache


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def nulls_first_key(value):
    return value is not None, value


def personal_data_in(text):
    """Return ``(kind, start, end)`` for each valid PII match, ordered by kind and then start."""

    def reversed_digits(value):
        return [int(digit) for digit in reversed(re.findall("[0-9]", value))]

    def is_valid_card(value):
        luhn_digits = "".join(
            str(digit * (1 + i % 2)) for i, digit in enumerate(reversed_digits(value))
        )
        return (
            16 <= len(reversed_digits(value)) <= 19
            and sum(map(int, luhn_digits)) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(reversed_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def find_secrets(text):
    """Return ``(kind, start, end)`` for each long enough match, ordered by start and then kind."""
    keyword = "(?ai:password|passwd|secret|token|api_?key)"
    detectors = {
        "assign": (rf"""{keyword}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 8),
        "access": ("(AKIA[A-Z0-9]+)", 16),
        "hex": ("([0-9a-f]+)", 32),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in detectors.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def without_repeats(docs, min_bytes=50):
    """Yield the removed duplicate spans and the remaining bytes of each ``(doc_id, text)``."""
    docs = [
        (float("inf") if n is None else n, (text or "").encode()) for n, text in docs
    ]
    first_doc_ids = {}
    for doc_id, data in sorted(docs):
        for offset in range(len(data) - min_bytes + 1):
            first_doc_ids.setdefault(data[offset : offset + min_bytes], doc_id)
    for doc_id, data in docs:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - min_bytes + 1):
            if first_doc_ids[data[offset : offset + min_bytes]] < doc_id:
                removal_mask[offset : offset + min_bytes] = b"x" * min_bytes
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def hash_leaf(*fields):
    return sha256(
        *("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def build_merkle_tree(leaves, fan_out):
    """Return the Merkle root and each leaf's proof, with one ``(position, siblings)`` per level."""
    level, proofs, leaves_per_node = list(leaves), [[] for _ in leaves], 1
    while len(level) > 1:
        groups = [level[i : i + fan_out] for i in range(0, len(level), fan_out)]
        for leaf_index, proof in enumerate(proofs):
            group, position = divmod(leaf_index // leaves_per_node, fan_out)
            proof.append(
                (position, groups[group][:position] + groups[group][position + 1 :])
            )
        level, leaves_per_node = [
            sha256(*group) for group in groups
        ], leaves_per_node * fan_out
    return level[0], proofs


def manifest_of(rows, fan_out=16):
    """Yield ``(doc_id, leaf, subroot, root, proof)`` for rows that start with an ID and source."""
    by_source = defaultdict(list)
    for row in rows:
        by_source[row[1]].append((nulls_first_key(row[0]), hash_leaf(*row)))
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    groups = [sorted(by_source[source]) for source in sources]
    subtrees = [
        build_merkle_tree([leaf for _, leaf in group], fan_out) for group in groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    for group, (subroot, proofs), subroot_proof in zip(
        groups, subtrees, subroot_proofs
    ):
        for ((_, doc_id), leaf), proof in zip(group, proofs):
            yield doc_id, leaf, subroot, root, proof + subroot_proof


def find_turn_faults(turns):
    """Yield each ``(role, text)``'s first fault: blank (b), duplicate (d), truncated (t) or "-"."""
    for i, (role, text) in enumerate(turns):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            yield "b"
        elif (role, text) in turns[:i]:
            yield "d"
        else:
            yield "-" if non_whitespace[-1] in ".!?" else "t"


def find_best_repair(initials, faults):
    """Return the minimum ``(cost, audit, new initials)``, allowing three consecutive inserts."""

    @cache
    def search(i, last_role, n_inserts):
        candidates = (
            [(0, "", "")] if i == len(faults) and last_role in ("", "a") else []
        )
        edits = [("I", 2, role, i, n_inserts + 1) for role in "ua" if n_inserts < 3]
        if i < len(faults):
            edits.append(("D", 3, "", i + 1, 0))
            if faults[i] in "-t":
                penalty = faults[i] == "t"
                edits.append(("K", penalty, initials[i], i + 1, 0))
                edits += [("R", 2 + penalty, role, i + 1, 0) for role in "ua"]
        for op, cost, role, next_index, next_inserts in edits:
            if not role or last_role + role in ("s", "u", "su", "ua", "au"):
                if suffix := search(next_index, role or last_role, next_inserts):
                    candidates.append(
                        (cost + suffix[0], op + suffix[1], role + suffix[2])
                    )
        return min(candidates, default=None)

    for i in reversed(range(len(faults))):
        search(i, "", 0)
    return search(0, "", 0)


def repair_conversation(rows):
    """Return the report and repaired turns for one conversation's ``(turn, role, text)`` rows."""
    filled = [
        (turn, *(" " if v is None else v for v in values)) for turn, *values in rows
    ]
    turns = [
        row[1:]
        for row in sorted(filled, key=lambda row: (nulls_first_key(row[0]), row[1:]))
    ]
    initials = [role[:1] or " " for role, _ in turns]
    faults = list(find_turn_faults(turns))
    cost, audit, roles = find_best_repair(initials, faults)
    assert re.fullmatch("(s?(ua)+)?", roles)
    original_turns = iter(turns)
    new_roles = iter(roles)
    repaired = []
    for op in audit:
        role, text = ("", "") if op == "I" else next(original_turns)
        if op != "D":
            new_role = {"u": "user", "a": "assistant"}.get(next(new_roles))
            repaired.append((role if op == "K" else new_role, text))
    turn_numbers = {turn for turn, *_ in rows if turn is not None}
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, "bdt"),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost,
        audit,
        sha256("\n".join(map(":".join, repaired))),
    ), repaired
