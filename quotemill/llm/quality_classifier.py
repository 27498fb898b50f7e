"""Text quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Shape features let the model
generalize patterns such as all caps, markup and repeated words to unseen vocabulary. Each binary
feature is scaled by its log-count ratio between the classes. Word and shape features are
L2-normalized separately, so that word features do not dominate in long texts.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from quotemill.llm.arrays import (
    Words,
    run_start_mask,
    to_list_array,
    apply_text_kernel,
    extend_ngram_hashes,
    splitmix64,
    hash_strings,
)
from quotemill.llm.columns import bounded_sample, pack_row, unpack_row, text_or_empty
from quotemill.session import checkpoint

# The highest bit of a feature id distinguishes shape features from word features.
FEATURE_BITS = 21
_HASH_BITS = FEATURE_BITS - 1
WORD_ORDER, SHAPE_ORDER = 2, 3
_CALIBRATION_FOLDS = 3
_MAX_EPOCHS, _TOLERANCE = 30, 0.05


@dataclass(frozen=True)
class QualityModel:
    """A fitted NBSVM with log-count ``ratios``, feature ``weights`` and Platt scaling parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    n_examples: int
    slope: float = 1.0
    offset: float = 0.0

    def margins(
        self, features: np.ndarray, text_indices: np.ndarray, n_texts: int
    ) -> np.ndarray:
        """Return each text's signed margin from the separating hyperplane."""
        normalized = _normalize_features(self.ratios, features, text_indices)
        return (
            np.bincount(text_indices, normalized * self.weights[features], n_texts)
            + self.bias
        )

    def score(self) -> Column:
        """Return a column with the probability that ``text`` is high quality."""

        def score_texts(texts: pa.Array) -> dict:
            margins = self.margins(*ngram_features(texts), len(texts))
            return {"score": _sigmoid(self.slope * margins + self.offset)}

        return apply_text_kernel(score_texts, "score double")["score"]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_000,
    cost: float = 1.0,
    max_features: int = 40_000_000,
) -> QualityModel:
    """Fit a model on the documents in ``docs`` that have a ``quality`` of 0 or 1 in ``labels``.

    Up to ``max_examples`` documents are sampled by id hash and featurized in Spark, and the model
    is fitted on the driver. Documents are dropped from the end of the sample if the total feature
    count would exceed ``max_features``, at eight bytes per feature. ``cost`` is the SVM's C
    parameter, which trades off hinge loss against regularization. Labels that are null, match no
    document or have a null id are ignored. Duplicate ids are deduplicated to their minimum label
    and first text in sort order. With only one class, every text scores close to that class; with
    no labels, every text scores 0.5.
    """
    valid_labels_df = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample_key = xxhash64("doc_id")
    sample_df = broadcast(bounded_sample(valid_labels_df, sample_key, max_examples))
    features_df = checkpoint(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(sample_df, "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
        .select(
            "doc_id",
            "quality",
            apply_text_kernel(_extract_feature_lists, "ids array<int>")["ids"].alias(
                "ids"
            ),
        )
    )
    examples = _limit_to_feature_budget(features_df, sample_key, max_features).toArrow()
    sort_order = pc.sort_indices(examples["doc_id"]).to_numpy()
    feature_rows = [examples["ids"][row].values.to_numpy() for row in sort_order]
    return _fit_calibrated_model(
        feature_rows,
        np.where(examples["quality"].to_numpy()[sort_order], 1.0, -1.0),
        cost,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 when ``score >= threshold``.

    The score depends only on the text, so identical texts score the same. A null or blank text has
    no features and is scored from the model's bias alone. Existing ``score`` and ``predicted``
    columns are overwritten. Texts are never truncated, and every row is scored regardless of its
    id. Empty input returns no rows.
    """
    score = col("score")
    packed_df = pack_row(docs, score=model.score())
    return unpack_row(
        packed_df, score=score, predicted=(score >= threshold).cast("int")
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Keep the rows that :func:`score_quality` predicts as high quality, without adding columns."""
    return docs.filter(model.score() >= threshold)


def ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature ids as one flat array, and the text index of each id."""
    words = Words.of(texts)
    positions = words.places()
    word_hashes = hash_strings(pc.ascii_lower(words.vocabulary))[words.ids]
    is_repeated = (words.ids == np.roll(words.ids, 1)) & (positions > 0)
    shape_hashes = splitmix64(
        2 * _encode_word_shapes(words.vocabulary)[words.ids] + is_repeated
    )
    text_index_bits = words.owners.astype(np.uint64) << np.uint64(FEATURE_BITS)
    keys = np.concatenate(
        [
            text_index_bits
            | feature_type << _HASH_BITS
            | splitmix64(hashes) >> np.uint64(64 - _HASH_BITS)
            for feature_type, (tokens, order) in enumerate(
                [(word_hashes, WORD_ORDER), (shape_hashes, SHAPE_ORDER)]
            )
            for hashes in _ngram_hashes(tokens, positions, order)
        ]
    ).view(np.int64)
    keys.sort()
    keys = keys[run_start_mask(keys)]
    return keys & ((1 << FEATURE_BITS) - 1), keys >> FEATURE_BITS


def _limit_to_feature_budget(
    examples_df: DataFrame, sample_key: Column, max_features: int
) -> DataFrame:
    """Keep examples in ``sample_key`` order while their total features fit ``max_features``."""
    n_features = 0
    for key, size in sorted(examples_df.select(sample_key, F.size("ids")).collect()):
        if (n_features := n_features + size) > max_features:
            return examples_df.filter(sample_key < key)
    return examples_df


def _ngram_hashes(
    tokens: np.ndarray, positions: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    hashes = tokens
    yield hashes
    for _ in range(order - 1):
        hashes = extend_ngram_hashes(hashes, tokens, positions)
        yield hashes


def _encode_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Encode each word's case, length bucket and last character (unless a letter) as an integer."""
    last_byte = pc.binary_slice(vocabulary.cast(pa.binary()), -1).cast(pa.binary(1))
    last_byte = np.frombuffer(
        last_byte.buffers()[1] or b"", np.uint8, len(last_byte)
    ).astype(np.int64)
    is_letter = (last_byte >= 0x80) | np.isin(
        last_byte, list(string.ascii_letters.encode())
    )
    length_bucket = np.minimum(pc.binary_length(vocabulary).to_numpy() // 4, 3)
    is_upper = pc.ascii_is_upper(vocabulary).to_numpy(zero_copy_only=False)
    is_lower = pc.ascii_is_lower(vocabulary).to_numpy(zero_copy_only=False)
    return (
        ((np.where(is_letter, 1, last_byte) * 4 + length_bucket) * 2 + is_upper) * 2
        + is_lower
    ).astype(np.uint64)


def _extract_feature_lists(texts: pa.Array) -> dict:
    features, text_indices = ngram_features(texts)
    return {
        "ids": to_list_array(
            features.astype(np.int32), np.bincount(text_indices, minlength=len(texts))
        )
    }


def _normalize_features(
    ratios: np.ndarray, features: np.ndarray, text_indices: np.ndarray | int = 0
) -> np.ndarray:
    """Return the features' log-count ratios, L2-normalized per text and feature type."""
    values = ratios[features]
    group_ids = 2 * text_indices + (features >> _HASH_BITS)
    norms = np.sqrt(np.bincount(group_ids, values * values)).astype(np.float32)
    return values / np.where(norms > 0, norms, 1)[group_ids]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def log_count_ratios(feature_rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in positive and negative examples.

    Both frequencies get the same additive smoothing, so an unseen feature has a log ratio of 0.
    """
    counts = np.zeros((2, 1 << FEATURE_BITS), np.float32)
    for features, label in zip(feature_rows, labels):
        counts[int(label > 0), features] += 1
    totals = counts.sum(axis=1, keepdims=True)
    if not totals.all():
        return np.zeros(1 << FEATURE_BITS, np.float32)
    counts /= totals
    counts += 1 / totals.min()
    np.log(counts, out=counts)
    return counts[1] - counts[0]


def fit_linear_svm(
    feature_rows: list[np.ndarray], labels: np.ndarray, cost: float
) -> QualityModel:
    """Minimize the hinge loss by dual coordinate descent (Hsieh et al., 2008).

    ``labels`` are +1 or -1. Each step solves for one example's dual variable, between 0 and
    ``cost``, and updates the weights in place. The bias is the weight of a constant feature.
    """
    ratios = log_count_ratios(feature_rows, labels)
    # Allocate all vectors in one buffer so the memory is released to the OS as soon as fitting ends.
    end_offsets = np.cumsum([len(features) for features in feature_rows], dtype=int)
    vectors = np.split(
        np.empty(end_offsets[-1] if feature_rows else 0, np.float32), end_offsets[:-1]
    )
    for vector, features in zip(vectors, feature_rows):
        vector[:] = _normalize_features(ratios, features)
    weights = np.zeros_like(ratios)
    bias = 0.0
    alphas = np.zeros(len(feature_rows))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(feature_rows)):
            vector, label = vectors[i], labels[i]
            gradient = label * (weights.take(feature_rows[i]) @ vector + bias) - 1
            unclipped_alpha = alphas[i] - gradient / (vector @ vector + 1)
            step = min(max(unclipped_alpha, 0), cost) - alphas[i]
            if step:
                max_violation = max(max_violation, abs(gradient))
                alphas[i] += step
                weights[feature_rows[i]] += np.float32(step * label) * vector
                bias += step * label
        if max_violation < _TOLERANCE:
            break
    return QualityModel(ratios, weights, float(bias), len(feature_rows))


def _fit_calibrated_model(
    feature_rows: list[np.ndarray], labels: np.ndarray, cost: float
) -> QualityModel:
    """Fit a model on all examples and calibrate it with Platt scaling on out-of-fold margins."""
    margins = np.zeros(len(feature_rows))
    folds = np.arange(len(feature_rows)) % _CALIBRATION_FOLDS
    for fold in range(_CALIBRATION_FOLDS):
        train_indices = np.flatnonzero(folds != fold)
        model = fit_linear_svm(
            [feature_rows[i] for i in train_indices], labels[train_indices], cost
        )
        for i in np.flatnonzero(folds == fold):
            margins[i] = model.margins(
                feature_rows[i], np.zeros(len(feature_rows[i]), int), 1
            )[0]
    slope, offset = _fit_platt_scaling(margins, labels)
    return replace(
        fit_linear_svm(feature_rows, labels, cost), slope=slope, offset=offset
    )


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and offset of a logistic curve to smoothed labels using clipped Newton steps."""
    n_positive = np.count_nonzero(labels > 0)
    n_negative = np.count_nonzero(labels < 0)
    targets = np.where(
        labels > 0, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    params = np.zeros(2)
    ridge = 0.01
    for _ in range(100):
        probabilities = _sigmoid(inputs @ params)
        hessian = (
            inputs.T * (probabilities * (1 - probabilities))
        ) @ inputs + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, inputs.T @ (targets - probabilities) - ridge * params
        )
        params += step / max(1, np.linalg.norm(step))
    return float(params[0]), float(params[1])
