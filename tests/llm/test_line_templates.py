"""Test template line removal with hand-written cases and a reference implementation."""

import random
import re
from collections import Counter, defaultdict

import pytest

from quotemill.llm.line_templates import (
    TemplateTree,
    drop_template_lines,
    find_recurring_templates,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpus import collect_by_id, documents, generate_text, words


def test_variable_fields_become_wildcards(spark):
    bodies = [generate_text(n, 12) for n in range(4)]
    texts = [
        f"Last updated by {generate_text(-n, 1)} on 2024-0{n}-01\n\n{body}\n  Page {n}  of 9"
        for n, body in enumerate(bodies, 1)
    ]
    texts[0] += "\nonly in two texts\nLast updated by nobody we know"
    texts[1] += "\nonly in two texts"
    docs = documents(spark, texts)
    assert collect_sorted_rows(find_recurring_templates(docs)) == [
        ("Last updated by <*> on <*>", 4),
        ("Page <*> of <*>", 4),
    ]
    cleaned = collect_by_id(drop_template_lines(docs))
    assert (
        cleaned[0].text
        == f"\n{bodies[0]}\nonly in two texts\nLast updated by nobody we know"
    )
    assert (cleaned[3].text, cleaned[3].n_dropped_lines) == (f"\n{bodies[3]}", 2)


def test_handles_duplicates_numbers_long_lines_and_null_ids(spark):
    long_line = generate_text("long", 20_000)
    texts = (
        ["again\nagain\nagain"] * 3
        + [f"{n} {n}\n{long_line}" for n in range(3)]
        + [long_line, None, ""]
    )
    cleaned = drop_template_lines(
        documents(spark, texts, [1, 1, None, 2, 2, None, 3, 4, 5])
    )
    assert collect_sorted_rows(cleaned, "text", "n_dropped_lines") == [
        (None, 0),
        ("", 0),
        ("", 1),
        *[(f"{n} {n}", 1) for n in range(2)],
        (f"2 2\n{long_line}", 0),
        *[("again\nagain\nagain", 0)] * 3,
    ]


def test_keeps_near_duplicate_body_once_and_drops_all_footers(spark):
    body = "\n".join(generate_text(n, 20) for n in range(4))
    footer = "All rights reserved."
    near_duplicates = [
        f"{body}  ",
        body,
        f"{body} ",
        body.replace(body.split()[9], "edited"),
    ]
    unrelated = [generate_text(f"other {n}", 30) for n in range(3)]
    texts = [f"{text}\n{footer}" for text in near_duplicates + unrelated] + [footer]
    cleaned = drop_template_lines(documents(spark, texts, [4, 1, 2, 3, 5, 6, 7, 0]))
    assert collect_sorted_rows(cleaned, "doc_id", "text") == list(
        enumerate(["", body, "", "", "", *unrelated])
    )


def make_credit_lines(template, count, n_values):
    """Generate synthetic credit lines, sampling both fields from ``n_values`` values."""
    rng = random.Random(template)
    values = [generate_text(n, 1) for n in range(n_values)]
    return [template.format(*rng.choices(values, k=2)) for _ in range(count)]


POSTED_BY_TEMPLATE = "This article was posted by {} in {} and may not be reused"


@pytest.mark.parametrize("count", [200, 20_000])
def test_fields_remain_wildcards_regardless_of_value_frequency(spark, count):
    bodies = [generate_text(f"body {n}", 10) for n in range(count)]
    docs = documents(
        spark,
        list(
            map(
                "\n".join,
                zip(bodies, make_credit_lines(POSTED_BY_TEMPLATE, count, 1_000)),
            )
        ),
    )
    cleaned = collect_by_id(drop_template_lines(docs))
    assert sum(cleaned[n].text == body for n, body in enumerate(bodies)) == count
    assert collect_sorted_rows(find_recurring_templates(docs)) == [
        (POSTED_BY_TEMPLATE.format("<*>", "<*>"), count)
    ]


def test_drops_rare_template_sharing_leaf_and_values_with_common_template(spark):
    rare_lines = make_credit_lines(
        "This article was written by {} in {} for our dear local readers", 8, 40
    )
    unique_line = f"This article was {generate_text('other', 10)}"
    lines = [
        *make_credit_lines(POSTED_BY_TEMPLATE, 1_000, 40),
        POSTED_BY_TEMPLATE.format("user7", "nowhere"),
        *rare_lines,
        unique_line,
    ]
    texts = [
        f"{generate_text(f'body {n}', 10)}\n{line}" for n, line in enumerate(lines)
    ]
    cleaned = drop_template_lines(documents(spark, texts))
    assert collect_sorted_rows(cleaned.filter("n_dropped_lines = 0"), "text") == [
        (texts[-1],)
    ]


def plain_version(texts, tree):
    def mask_line(line):
        tokens = words(line)
        masked = ["<*>" if re.search("[0-9]", token) else token for token in tokens]
        return tuple(masked if set(masked) != {"<*>"} else tokens)

    def get_candidate_cores(tokens, fields, support):
        frequent = [field for field in fields if support[field] >= tree.min_texts]
        ranked = sorted(frequent, key=lambda field: (-support[field], field))
        return [
            frozenset(ranked[:n])
            for n in range(1, len(ranked) + 1)
            if n / (len(tokens) - tokens.count("<*>")) >= tree.min_similarity
            and (n - 1) / len(tokens) < tree.min_similarity
        ], frequent

    leaves = defaultdict(lambda: defaultdict(set))
    assignments = {}
    for text in texts:
        for tokens in map(mask_line, filter(words, text.split("\n"))):
            leaves[len(tokens), tokens[: tree.depth]][tokens].add(text)
    for leaf_key, leaf in leaves.items():
        fields = {
            tokens: [f for f in enumerate(tokens) if f[1] != "<*>"] for tokens in leaf
        }
        while True:
            support = Counter(
                f for tokens in fields for f in fields[tokens] for _ in leaf[tokens]
            )
            candidates = {
                tokens: get_candidate_cores(tokens, line_fields, support)
                for tokens, line_fields in fields.items()
            }
            texts_by_core, n_assigned_before = defaultdict(set), len(assignments)
            for tokens, (cores, _) in candidates.items():
                for core in cores:
                    texts_by_core[core] |= leaf[tokens]
            fields = {
                tokens: frequent
                for tokens, (cores, frequent) in candidates.items()
                if cores
            }
            for tokens, (cores, _) in candidates.items():
                if recurring := [
                    core for core in cores if len(texts_by_core[core]) >= tree.min_texts
                ]:
                    fields[tokens] = recurring[0]
                    assignments.setdefault(tokens, set()).update(
                        (leaf_key, core) for core in recurring
                    )
            if len(assignments) == n_assigned_before:
                break

    texts_by_core, is_near_duplicate = defaultdict(list), {}
    for text in dict.fromkeys(texts):
        line_lengths = defaultdict(list)
        for line in text.split("\n"):
            if mask_line(line) in assignments:
                line_lengths[mask_line(line)].append(len(line))
        is_near_duplicate[text] = 2 * sum(
            max(lengths) * len(lengths) for lengths in line_lengths.values()
        ) > len(text)
        for core in set().union(*map(assignments.get, line_lengths)):
            texts_by_core[core].append(text)

    def get_canonical_text(core):
        n_duplicates = sum(map(is_near_duplicate.get, texts_by_core[core]))
        return (
            texts_by_core[core][0]
            if n_duplicates and len(texts_by_core[core]) - n_duplicates < tree.min_texts
            else None
        )

    def should_keep(line, text):
        return all(
            get_canonical_text(core) == text
            for core in assignments.get(mask_line(line), ())
        )

    return [
        "\n".join(line for line in text.split("\n") if should_keep(line, text))
        for text in texts
    ]


def test_matches_reference_implementation(spark):
    rng = random.Random(0)
    tree = TemplateTree(depth=2, min_similarity=0.6, min_texts=4)

    def generate_token():
        return rng.choice(
            [*"aaab", f"x{rng.randrange(3)}", generate_text(rng.random(), 1)]
        )

    def generate_line():
        return " ".join(generate_token() for _ in range(rng.randrange(6)))

    texts = ["\n".join(generate_line() for _ in range(5)) for _ in range(120)]
    cleaned = collect_by_id(drop_template_lines(documents(spark, texts), tree))
    assert [cleaned[n].text for n in range(120)] == plain_version(texts, tree) != texts
