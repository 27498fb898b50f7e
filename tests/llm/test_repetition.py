"""Test repetition metrics against a pure-Python reference and filters at their thresholds."""

import random
from collections import Counter

import pytest

from quotemill.llm.repetition import RepetitionLimits, apply_repetition_rules
from tests.llm.corpus import collect_by_id, documents, generate_text, words


def reference_counts(text):
    tokens = words(text)
    lines = (text or "").split("\n")
    n_chars = sum(map(len, tokens))
    dup_lines = [
        line for n, line in enumerate(lines) if words(line) and line in lines[:n]
    ]

    def ngrams(n):
        return [tuple(tokens[pos : pos + n]) for pos in range(len(tokens) - n + 1)]

    def dup_ngram_share(n):
        first_pos = {gram: pos for pos, gram in reversed(list(enumerate(ngrams(n))))}
        starts = (pos for pos, gram in enumerate(ngrams(n)) if first_pos[gram] < pos)
        return sum(
            len(tokens[i]) for i in {pos + k for pos in starts for k in range(n)}
        ) / (n_chars or 1)

    counts = Counter(ngrams(3))
    repeated_positions = {
        pos + k
        for pos, gram in enumerate(ngrams(3))
        if counts[gram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": n_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(dup_lines),
        "n_repeat_words": len(repeated_positions),
        "dup_line_share": len("".join(words(" ".join(dup_lines)))) / (n_chars or 1),
    } | {
        f"dup_{n}gram_share": dup_ngram_share(n)
        for n in RepetitionLimits().ngram_shares
    }


def test_metrics_match_reference_counts(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a\n", "é😀 ", "\n", " \t", "<b>|", "A\r\n", " "]
    texts = ["".join(rng.choices(fragments, k=n * 3)) for n in range(80)]
    texts += [
        None,
        " \n \n",
        "a a a",
        "a a a",
        "a a a a",
        f"{generate_text(1, 150_000)} {generate_text(1, 40)}",
    ]
    metrics = collect_by_id(apply_repetition_rules(documents(spark, texts)))
    for n, text in enumerate(texts):
        expected = reference_counts(text)
        assert {name: metrics[n][name] for name in expected} == pytest.approx(
            expected
        ), n


def test_filter_flags_at_threshold_boundaries(spark):
    def make_repeated_text(n_words, n_repeated):
        return (
            f"{generate_text(1, n_words - n_repeated)} {generate_text(1, n_repeated)}"
        )

    short_line = generate_text(2, 4)
    cases = {
        generate_text(1, 49): (True, False),
        generate_text(1, 50): (False, True),
        make_repeated_text(100, 10): (False, True),
        make_repeated_text(100, 11): (False, False),
        make_repeated_text(100, 25): (False, False),
        make_repeated_text(99, 25): (True, False),
        "\n".join(f"{short_line}\n{generate_text(-n, 11)}" for n in range(3, 13)): (
            False,
            False,
        ),
        None: (True, False),
    }
    results = collect_by_id(apply_repetition_rules(documents(spark, list(cases))))
    assert [(results[n].base_failed, results[n].kept) for n in range(8)] == list(
        cases.values()
    )
