"""Repetition quality filters based on the fraction of a text in duplicate n-grams and lines."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotemill.llm.arrays import (
    ROLLING_HASH_BASE,
    Words,
    run_start_mask,
    apply_text_kernel,
    splitmix64,
)
from quotemill.llm.columns import pack_row, unpack_row

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds a text must satisfy to pass the repetition filter.

    Shares are fractions of the characters in words. ``ngram_shares`` is keyed by n-gram length,
    since longer n-grams are less likely to repeat by chance. The default shares are those published
    for the MassiveText corpus (Rae et al., 2021).
    """

    min_words: int = 50
    repeat_word_percent: int = 50
    line_share: float = 0.2
    ngram_shares: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )


def apply_repetition_rules(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Add counts, repetition shares and the ``base_failed`` and ``kept`` flags to each row.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line) and ``n_repeat_words`` (words in repeated trigrams, including the
    first occurrence). ``base_failed`` flags texts that are too short or consist mostly of such
    words. ``dup_line_share`` and ``dup_<n>gram_share`` are the fractions of word characters in
    lines and n-grams that occurred earlier in the text. A text is ``kept`` if it passes the base
    check and no share exceeds its limit.

    A null or blank text gets zero metrics and fails. Texts are measured in full regardless of
    length. Rows are evaluated independently, so ids and duplicate rows have no effect. Existing
    columns with the output names are overwritten. A share equal to its limit passes. Empty input
    returns no rows.
    """
    lengths = sorted(limits.ngram_shares)
    thresholds = {"dup_line_share": limits.line_share}
    thresholds |= {f"dup_{n}gram_share": limits.ngram_shares[n] for n in lengths}
    schema = ", ".join(
        [f"{name} bigint" for name in _COUNT_COLUMNS]
        + [f"{n} double" for n in thresholds]
    )
    metrics = col("found")
    base_failed = (metrics["n_words"] < limits.min_words) | (
        100 * metrics["n_repeat_words"]
        > limits.repeat_word_percent * metrics["n_words"]
    )
    passes_filter = reduce(
        and_,
        (metrics[name] <= threshold for name, threshold in thresholds.items()),
        ~base_failed,
    )
    return unpack_row(
        pack_row(
            docs,
            found=apply_text_kernel(
                partial(_compute_repetition_metrics, lengths=lengths), schema
            ),
        ),
        **{name: metrics[name] for name in _COUNT_COLUMNS},
        base_failed=base_failed,
        kept=passes_filter,
        **{name: metrics[name] for name in thresholds},
    )


def _compute_repetition_metrics(texts: pa.Array, lengths: Sequence[int]) -> dict:
    words = Words.of(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]

    def sum_by_text(text_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)).astype(np.int64)

    word_chars = sum_by_text(words.owners, word_lengths)
    line_text_indices, line_chars = _find_duplicate_lines(texts)
    metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": sum_by_text(
            words.owners, _count_symbols(words.vocabulary)[words.ids]
        ),
        "n_dup_lines": np.bincount(line_text_indices, minlength=len(texts)),
        "dup_line_share": sum_by_text(line_text_indices, line_chars)
        / np.maximum(word_chars, 1),
    }
    for n, starts, is_duplicate in _find_repeated_ngrams(
        words, max(REPEAT_WINDOW, *lengths)
    ):
        if n == REPEAT_WINDOW:
            metrics["n_repeat_words"] = sum_by_text(
                words.owners, _coverage_mask(starts, n, len(word_lengths))
            )
        if n in lengths:
            duplicate_chars = sum_by_text(
                words.owners,
                word_lengths
                * _coverage_mask(starts[is_duplicate], n, len(word_lengths)),
            )
            metrics[f"dup_{n}gram_share"] = duplicate_chars / np.maximum(word_chars, 1)
    return metrics


def _find_repeated_ngrams(
    words: Words, max_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(n, starts, is_duplicate)`` for the n-grams that repeat within their text.

    ``is_duplicate`` marks every occurrence after the first. A rolling hash is extended by one word
    per length. An n-gram can only repeat if its prefix does, so the candidate set shrinks quickly.
    """
    token_hashes = splitmix64(words.ids.astype(np.uint64) + ROLLING_HASH_BASE)
    remaining_words = words.counts[words.owners] - words.places()
    starts = np.arange(len(token_hashes))
    hashes = splitmix64(words.owners.astype(np.uint64))
    for n in range(1, max_length + 1):
        in_bounds = remaining_words[starts] >= n
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * ROLLING_HASH_BASE + token_hashes[starts + n - 1]
        order = np.argsort(hashes)
        starts, hashes = starts[order], hashes[order]
        run_starts = np.flatnonzero(run_start_mask(hashes))
        run_lengths = np.diff(run_starts, append=len(hashes))
        is_duplicate = starts > np.repeat(
            np.minimum.reduceat(starts, run_starts), run_lengths
        )
        is_repeated = np.repeat(run_lengths > 1, run_lengths)
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield n, starts, is_duplicate[is_repeated]


def _coverage_mask(starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    is_covered = np.zeros(n_words, bool)
    for offset in range(length):
        is_covered[starts + offset] = True
    return is_covered


def _count_symbols(vocabulary: pa.Array) -> np.ndarray:
    pattern = f"[{SYMBOLS.decode()}]"
    return pc.count_substring_regex(vocabulary.cast(pa.binary()), pattern).to_numpy()


def _find_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and word character count of each non-blank duplicate line."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = pc.dictionary_encode(lines_by_text.flatten())
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()
    line_ids = lines.indices.to_numpy()
    order = np.lexsort((line_ids, text_indices))
    duplicates = order[~run_start_mask(text_indices[order], line_ids[order])]
    words = Words.of(lines.dictionary.take(line_ids[duplicates]))
    char_counts = np.bincount(
        words.owners, pc.utf8_length(words.vocabulary).take(words.ids), len(duplicates)
    )
    return text_indices[duplicates][words.counts > 0], char_counts[words.counts > 0]
