"""Test PII patterns, the tagger's gradients and decoding, and its added recall on unseen text.

All addresses and numbers in this module are synthetic.
"""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from quotemill.llm import personal_data
from quotemill.llm.personal_data import (
    find_personal_data,
    label_by_patterns,
    train_tagger,
)
from quotemill.llm.spans import redact_spans
from quotemill.llm.tagger import CORE, Tagger, viterbi
from tests.llm.corpus import collect_by_id, documents, generate_text

VALID_CARD = "4111111111111111"
MISTYPED_CARD = "4111111111111112"


def find_personal_values(spark, texts, tagger=None):
    rows = collect_by_id(find_personal_data(documents(spark, texts), tagger))
    return [
        [(span.kind, texts[n][span.start : span.end]) for span in rows[n].spans]
        for n in range(len(texts))
    ]


def test_patterns_handle_edge_cases(spark):
    cases = {
        None: [],
        "é😀 a@b.example_c@d.example x@nodot": [
            ("email", "a@b.example"),
            ("email", "_c@d.example"),
        ],
        "255.0.000255.1 256.1.1.1 1.2.3": [("ip", "255.0.000255.1")],
        "999.1.2.3.4 and 1.2.3.4.5": [("ip", "1.2.3.4")],
        f"{MISTYPED_CARD}, 4111-1111 1111-1111": [("card", "4111-1111 1111-1111")],
        f"1234 {VALID_CARD}": [],
        "+1234567, +1 (234) 5678., +1234567890123456": [("phone", "+1 (234) 5678")],
        "+1.2.3.4 5678": [("ip", "1.2.3.4"), ("phone", "+1.2.3.4 5678")],
        "x" * 300_000
        + " "
        + "1" * 300_000
        + " 1.1 @ z@example.org": [("email", "z@example.org")],
    }
    assert find_personal_values(spark, list(cases)) == list(cases.values())


def test_redaction_merges_overlapping_spans(spark):
    docs = documents(spark, ["é +1.2.3.4 5678 or a@b.example!", "nothing", None])
    redacted_df = find_personal_data(docs).withColumn(
        "text", redact_spans(col("text"), col("spans"))
    )
    assert [row.text for _, row in sorted(collect_by_id(redacted_df).items())] == [
        "é [phone] or [email]!",
        "nothing",
        None,
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = Tagger.untrained(2, rng).weights
    tagger = Tagger(
        {name: rng.normal(0, 0.3, weight.shape) for name, weight in weights.items()}
    )
    windows = np.frombuffer(b"a1@ B.x9", np.uint8).reshape(4, 2)
    tags = np.array([[0, 3], [1, 4], [2, 0], [0, 1]])
    _, gradients = tagger.loss_and_gradients(windows, tags)
    for name, values in tagger.weights.items():
        direction = rng.normal(size=values.shape)
        losses = [
            Tagger(
                tagger.weights | {name: values + step * direction}
            ).loss_and_gradients(windows, tags)[0]
            for step in (1e-6, -1e-6)
        ]
        slope = (losses[0] - losses[1]) / 2e-6
        assert (gradients[name] * direction).sum() == pytest.approx(
            slope, rel=1e-4
        ), name


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(1)
    emissions = rng.normal(size=(6, 3, 4))
    transitions = rng.normal(size=(3, 3))
    for window, path in enumerate(viterbi(emissions, transitions).T):

        def score_path(tags):
            return (
                emissions[range(6), tags, window].sum()
                + transitions[tags[:-1], tags[1:]].sum()
            )

        assert list(path) == max(map(list, product(range(3), repeat=6)), key=score_path)


def generate_fake_pii(rng):
    def random_digits(count):
        return "".join(rng.choices("0123456789", k=count))

    return rng.choice(
        [
            f"{generate_text(rng.random(), 1)}.{random_digits(2)}@mail.example.org",
            ".".join(str(rng.randrange(256)) for _ in range(4)),
            VALID_CARD,
            f"+1 ({random_digits(3)}) 555-{random_digits(4)}",
            f"in {random_digits(4)}, version {random_digits(1)}.{random_digits(1)}",
        ]
    )


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(0)
    texts = [
        f"{generate_text(n, 20)} {generate_fake_pii(rng)} {generate_text(-n, 20)}"
        for n in range(1, 300)
    ]
    return train_tagger(label_by_patterns(documents(spark, [*texts, None, ""])))


def test_tagger_detects_pii_missed_by_patterns(spark, tagger):
    entities = [
        ("card", MISTYPED_CARD),
        ("phone", "(201) 555-0187"),
        ("card", "5105 1051 0510 5101"),
    ]
    texts = [
        f"{generate_text(value, 30)} {value} {generate_text(kind, 30)}"
        for kind, value in entities
    ]
    clean_texts = [
        f"{generate_text(n, 40)} in 1987, version 2.1 {generate_text(n, 9)}"
        for n in range(1_000, 1_030)
    ]
    assert (
        find_personal_values(spark, texts + clean_texts, tagger)
        == [[entity] for entity in entities] + [[]] * 30
    )


def test_detects_card_next_to_ip_and_ignores_digits_inside_word(spark, tagger):
    filler = generate_text("lead", 12)
    ip_entity = ("ip", "192.0.2.17")
    snippets = [
        f"{ip_entity[1]} {VALID_CARD}",
        f"{VALID_CARD} {ip_entity[1]}",
        f"f{MISTYPED_CARD}c",
    ]
    texts = [f"{filler} {snippet} {filler}" for snippet in snippets]
    assert find_personal_values(spark, texts, tagger) == [
        [ip_entity, ("card", VALID_CARD)]
    ] * 2 + [[]]


def test_detects_span_at_every_offset_around_window_boundary(spark, tagger):
    filler = generate_text("lead", 60)
    texts = [
        f"{filler[:n]} {MISTYPED_CARD} {filler}"
        for n in range(2 * CORE - 20, 2 * CORE + 3)
    ]
    texts.append(f"{generate_text('long', 20_000)} {MISTYPED_CARD} kalo")
    assert find_personal_values(spark, texts, tagger) == [
        [("card", MISTYPED_CARD)]
    ] * len(texts)
    assert find_personal_values(spark, [None, "", "é"], tagger) == [[], [], []]


def test_train_tagger_returns_none_without_labels(spark):
    assert (
        train_tagger(label_by_patterns(documents(spark, ["plain words", None]))) is None
    )
    assert train_tagger(label_by_patterns(documents(spark, []))) is None


@pytest.mark.parametrize("n_addresses", [0, 500])
def test_small_training_sample_includes_rare_pii_kinds(spark, monkeypatch, n_addresses):
    pii_values = ["192.0.2.17", VALID_CARD, "+1 (201) 555-0187"]
    pii_values += [f"user{n}@example.org" for n in range(n_addresses)]
    texts = [
        f"{generate_text(n, 20)} {value} {generate_text(value, 20)}"
        for n, value in enumerate(pii_values)
    ]
    texts += [generate_text(f"plain {n}", 20) for n in range(3_000)]
    monkeypatch.setattr(personal_data, "train", lambda symbols, tags, *_: tags)
    tags = train_tagger(label_by_patterns(documents(spark, texts)), max_texts=16)
    assert tags is not None and len(tags) <= 16 * 3
    sampled_kinds = {
        personal_data.PII_KINDS[(tag - 1) // 2] for tag in np.unique(tags) if tag
    }
    assert sampled_kinds == {"ip", "card", "phone"} | (
        {"email"} if n_addresses else set()
    )
    assert np.count_nonzero(~tags.any(axis=1)) >= 8
