"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is its maximum-likelihood estimate given its context, interpolated with its
probability given a context one token shorter. The base case is a uniform distribution over the
vocabulary plus one unknown word. Interpolation weights depend on the context's count, bucketed by
powers of two.

Weights are fitted by expectation-maximisation (EM) on leave-one-out estimates: the tokens of each
training text are predicted from the counts of all the other training texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrays_zip, coalesce, lit, size

from quotemill.llm.arrays import run_offsets
from quotemill.llm.ngram_counts import (
    count_ngrams_by_chunk,
    iter_chunk_rows,
    get_text_values,
    unpack_integers,
)
from quotemill.session import checkpoint

CONTEXT_BUCKETS = 64
# A weight's likelihood depends only on the ratio of the two probabilities it interpolates. Tasks
# bin the held-out tokens by that ratio, in steps of about 2%, which bounds the input size for EM.
_STEPS_PER_DOUBLING = 32
_LEAST_STEP = -4096
_STEPS = 8192
_SCORE_SCHEMA = (
    "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, "
    "score double"
)


@dataclass(frozen=True)
class _InterpolatedModel:
    """Training set statistics and the weights fitted so far, per n-gram order and bucket."""

    n_texts: int
    n_tokens: int
    n_types: int
    weights: tuple[np.ndarray, ...] = ()

    def estimates(
        self, chunk: pa.RecordBatch, deleted: bool
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each token's context bucket and maximum-likelihood estimate, per n-gram order."""
        lengths = get_text_values(chunk, "lengths")
        context_counts = self.n_tokens - deleted * np.repeat(lengths, lengths)
        for n, (total_counts, own_counts) in enumerate(
            zip(chunk["totals"][0], chunk["owns"][0])
        ):
            counts = unpack_integers(total_counts.as_py()) - (
                unpack_integers(own_counts.as_py()) if deleted else 0
            )
            clipped = np.maximum(context_counts, 0)
            yield np.frexp(clipped if n else clipped > 0)[1].astype(
                int
            ), counts / np.maximum(clipped, 1)
            context_counts = np.roll(counts, 1)
            context_counts[run_offsets(lengths)] = self.n_texts - deleted

    def mixed(self, estimates: Iterator[tuple[np.ndarray, ...]]) -> np.ndarray | float:
        """Return interpolated token probabilities, consuming one estimate per fitted order."""
        probs = 1 / (self.n_types + 1)
        for weights, (buckets, estimate) in zip(self.weights, estimates):
            probs = probs + weights[buckets] * (estimate - probs)
        return probs


def score_texts(docs: DataFrame, training: Column, order: int = 2) -> DataFrame:
    """Score each document with a model trained on the rows where ``training`` is true.

    ``score`` is the text's log10 probability under the interpolated model of n-grams up to
    ``order``. ``base_score`` is its log10 probability under a unigram model with add-one smoothing.
    ``n_tokens`` counts the words plus the end-of-text token, ``n_known`` counts the tokens seen in
    training, and ``train_tokens`` is the total number of training tokens. ``held_out`` flags rows
    excluded from training, including those where ``training`` is null.

    A null or blank text consists of the end-of-text token only. Texts are never truncated, and
    duplicate rows are counted each time they occur. With no training rows, all scores are 0.
    ``doc_id`` is passed through and other columns are ignored. Empty input returns no rows.
    """
    chunks = count_ngrams_by_chunk(
        docs, coalesce(training, lit(False)), order
    ).persist()
    try:
        train_texts = F.filter(
            arrays_zip("training", "lengths"), lambda text: text["training"]
        )
        n_tokens = aggregate(
            train_texts["lengths"], lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        train_stats = chunks.agg(
            F.sum(size(train_texts)), F.sum(n_tokens), F.sum("new_types")
        ).first()
        model = _InterpolatedModel(*(stat or 0 for stat in train_stats))
        for _ in range(order):
            histogram = (
                chunks.mapInArrow(
                    partial(_count_held_out_ratios, model=model),
                    "cell long, tokens long",
                )
                .groupBy("cell")
                .agg(F.sum("tokens").alias("tokens"))
                .toArrow()
            )
            buckets, steps = np.divmod(histogram["cell"].to_numpy(), _STEPS)
            ratios = 2.0 ** ((steps + _LEAST_STEP) / _STEPS_PER_DOUBLING)
            weights = fit_mixture_weights(
                buckets, ratios, histogram["tokens"].to_numpy()
            )
            model = replace(model, weights=(*model.weights, weights))
        schema = (
            f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_SCORE_SCHEMA}"
        )
        return checkpoint(
            chunks.mapInArrow(partial(_score_batches, model=model), schema)
        )
    finally:
        chunks.unpersist()


def fit_mixture_weights(
    buckets: np.ndarray, ratios: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Fit each bucket's higher-order weight by EM, maximising the held-out likelihood.

    ``ratios`` holds the higher-order estimate divided by the lower-order one. A pseudocount of 0.5
    is added to each component so that no weight reaches 1. An empty bucket inherits the weight of
    the bucket below it. Bucket 0 (unseen contexts) has weight 0.
    """
    bucket_totals = np.bincount(buckets, token_counts, CONTEXT_BUCKETS)
    weights = np.full(CONTEXT_BUCKETS, 0.5)
    for _ in range(1000):
        weighted_ratios = weights[buckets] * ratios
        expected_counts = (
            token_counts * weighted_ratios / (weighted_ratios + 1 - weights[buckets])
        )
        prev_weights = weights
        weights = (np.bincount(buckets, expected_counts, CONTEXT_BUCKETS) + 0.5) / (
            bucket_totals + 1
        )
        if np.abs(weights - prev_weights).max() < 1e-7:
            break
    weights[0] = 0
    return weights[
        np.maximum.accumulate(
            np.where(bucket_totals > 0, np.arange(CONTEXT_BUCKETS), 0)
        )
    ]


def _count_held_out_ratios(
    batches: Iterator[pa.RecordBatch], model: _InterpolatedModel
) -> Iterator[pa.RecordBatch]:
    """Count training tokens by context bucket and ratio for the lowest unfitted n-gram order."""
    for chunk in iter_chunk_rows(batches):
        train_mask = np.repeat(
            get_text_values(chunk, "training"), get_text_values(chunk, "lengths")
        )
        estimates = model.estimates(chunk, deleted=True)
        lower_order = model.mixed(estimates)
        buckets, higher_order = next(estimates)
        with np.errstate(divide="ignore", invalid="ignore"):
            steps = np.rint(
                np.log2((higher_order / lower_order)[train_mask]) * _STEPS_PER_DOUBLING
            )
        cells = buckets[train_mask] * _STEPS + (steps - _LEAST_STEP).clip(
            0, _STEPS - 1
        ).astype(int)
        token_counts = np.bincount(cells)
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(token_counts),
                "tokens": token_counts[token_counts > 0],
            }
        )


def _score_batches(
    batches: Iterator[pa.RecordBatch], model: _InterpolatedModel
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunk_rows(batches):
        lengths = get_text_values(chunk, "lengths")
        counts = unpack_integers(chunk["totals"][0][0].as_py())
        sum_per_text = partial(np.add.reduceat, indices=run_offsets(lengths))
        add_one_probs = (counts + 1) / (model.n_tokens + model.n_types + 1)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_ids"][0].values,
                "held_out": ~get_text_values(chunk, "training"),
                "n_tokens": lengths,
                "n_known": sum_per_text((counts > 0).astype(np.int64)),
                "train_tokens": np.full(len(lengths), model.n_tokens),
                "base_score": sum_per_text(np.log10(add_one_probs)),
                "score": sum_per_text(
                    np.log10(model.mixed(model.estimates(chunk, deleted=False)))
                ),
            }
        )
