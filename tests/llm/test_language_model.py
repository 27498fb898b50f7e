"""Test that scores match an in-memory reference model, however the corpus is partitioned."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from quotemill.llm import ngram_counts
from quotemill.llm.language_model import fit_mixture_weights, score_texts
from tests.builders import collect_sorted_rows
from tests.llm.corpus import collect_by_id, documents, ascii_lower, generate_text, words


def reference_scores(texts, train_ids, order):
    """Return each text's token count, known token count, add-one score and interpolated score."""
    tokens = [[*words(ascii_lower(text)), None] for text in texts]
    ngrams = [
        [
            [
                tuple(([0] * n + doc_tokens)[i : i + n + 1])
                for i in range(len(doc_tokens))
            ]
            for n in range(order)
        ]
        for doc_tokens in tokens
    ]

    def count_ngrams(doc_ids):
        observed = [
            ngram for doc_id in doc_ids for level in ngrams[doc_id] for ngram in level
        ]
        return Counter(observed), Counter(ngram[:-1] for ngram in observed)

    counts, context_counts = count_ngrams(train_ids)
    vocab_size = sum(len(ngram) == 1 for ngram in counts)
    weights = []

    def estimate_ngram(doc_id, n, position, held_out_counts):
        ngram = ngrams[doc_id][n][position]
        context_count = context_counts[ngram[:-1]] - held_out_counts[1][ngram[:-1]]
        bucket = context_count.bit_length() if n else min(context_count, 1)
        return bucket, (counts[ngram] - held_out_counts[0][ngram]) / (
            context_count or 1
        )

    def interpolate_prob(doc_id, position, held_out_counts):
        prob = 1 / (vocab_size + 1)
        for n, bucket_weights in enumerate(weights):
            bucket, estimate = estimate_ngram(doc_id, n, position, held_out_counts)
            weight = bucket_weights[
                max(fitted for fitted in bucket_weights if fitted <= bucket)
            ]
            prob = weight * estimate + (1 - weight) * prob
        return prob

    for n in range(order):
        ratios_by_bucket = defaultdict(list)
        for doc_id in train_ids:
            doc_counts = count_ngrams([doc_id])
            for position in range(len(tokens[doc_id])):
                bucket, estimate = estimate_ngram(doc_id, n, position, doc_counts)
                ratios_by_bucket[bucket].append(
                    estimate / interpolate_prob(doc_id, position, doc_counts)
                )
        fitted_weights = {}
        for bucket, ratios in ratios_by_bucket.items():
            weight, ratios = 0.5, np.array(ratios)
            for _ in range(1_000):
                weight = (
                    (weight * ratios / (weight * ratios + 1 - weight)).sum() + 0.5
                ) / (len(ratios) + 1)
            fitted_weights[bucket] = weight
        weights.append(fitted_weights | {0: 0})
    return [
        (
            len(doc_tokens),
            sum(counts[(token,)] > 0 for token in doc_tokens),
            sum(
                math.log10((counts[(t,)] + 1) / (context_counts[()] + vocab_size + 1))
                for t in doc_tokens
            ),
            sum(
                math.log10(interpolate_prob(doc_id, i, count_ngrams([])))
                for i in range(len(doc_tokens))
            ),
        )
        for doc_id, doc_tokens in enumerate(tokens)
    ]


def phrased(seed):
    rng = random.Random(seed)
    phrases = [
        "The cat sat",
        "a dog ran off",
        "the É",
        "sat down",
        generate_text(seed, 1),
    ]
    return " ".join(rng.choices(phrases, k=rng.randrange(8)))


@pytest.mark.parametrize("order, fan_out", [(2, 512), (3, 3)])
def test_scores_match_reference_model(spark, monkeypatch, order, fan_out):
    monkeypatch.setattr(ngram_counts, "FAN_OUT", fan_out)
    monkeypatch.setattr(ngram_counts, "CHUNK_BYTES", 4_000)
    monkeypatch.setattr(ngram_counts, "BUCKET_TOKENS", 200)
    texts = [None, "the cat sat down", "down sat cat the", *map(phrased, range(100))]
    scored = collect_by_id(
        score_texts(documents(spark, texts), col("doc_id") > 9, order)
    )
    for n, (*counts, base_score, score) in enumerate(
        reference_scores(texts, range(10, 103), order)
    ):
        assert [scored[n].n_tokens, scored[n].n_known, scored[n].held_out] == [
            *counts,
            n <= 9,
        ]
        assert scored[n].base_score == pytest.approx(base_score, rel=1e-12)
        assert scored[n].score == pytest.approx(score, rel=5e-3)
    assert scored[1].score > scored[1].base_score > scored[2].score
    assert scored[0].train_tokens == sum(scored[n].n_tokens for n in range(10, 103))


def test_expectation_maximisation_recovers_known_weights():
    buckets = np.array([1, 1, 3, 3, 0])
    ratios = np.array([0, 1e9, 0, 1e9, 0])
    weights = fit_mixture_weights(buckets, ratios, np.array([9e5, 1e5, 3e5, 7e5, 50]))
    assert weights[:5] == pytest.approx([0, 0.1, 0.1, 0.7, 0.7], abs=1e-5)


def test_handles_null_ids_duplicate_rows_long_text_and_empty_training_set(spark):
    docs_df = documents(spark, ["a", "a", "a b", "b " * 300_000], [1, 1, None, 2])
    scored_df = score_texts(docs_df, col("doc_id") == 1)
    assert collect_sorted_rows(
        scored_df, "doc_id", "held_out", "n_tokens", "n_known", "train_tokens"
    ) == [
        (None, True, 3, 2, 4),
        *[(1, False, 2, 2, 4)] * 2,
        (2, True, 300_001, 1, 4),
    ]
    assert (
        collect_sorted_rows(score_texts(docs_df, lit(False)), "base_score", "score")
        == [(0, 0)] * 4
    )


@pytest.mark.parametrize("values", [[], [0], [255, 256, 7], [2**63 - 1, 1]])
def test_integer_packing_round_trips(values):
    assert (
        ngram_counts.unpack_integers(
            ngram_counts.pack_integers(np.array(values, np.int64))
        ).tolist()
        == values
    )
