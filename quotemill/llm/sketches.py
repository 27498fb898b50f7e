"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.arrays import (
    ROLLING_HASH_BASE,
    Words,
    run_start_mask,
    extend_ngram_hashes,
    splitmix64,
)

_VALUE_BITS = np.uint64(40)
_VALUE_MASK = (np.uint64(1) << _VALUE_BITS) - np.uint64(1)
_EMPTY_BIN = np.iinfo(np.uint64).max


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the text index of each hash.

    ASCII letters are lowercased. A text with fewer than ``width`` words produces a single shingle
    containing all of them.
    """
    words = Words.of(pc.ascii_lower(texts))
    positions = words.places()
    hashes = token_hashes = words.hashes()
    for _ in range(width - 1):
        hashes = extend_ngram_hashes(hashes, token_hashes, positions)
    is_complete = positions >= np.minimum(words.counts, width)[words.owners] - 1
    hashes = hashes[is_complete]
    text_indices = words.owners[is_complete]
    for text_hashes in np.split(
        hashes, np.flatnonzero(run_start_mask(text_indices))[1:]
    ):
        text_hashes.sort()
    is_distinct = run_start_mask(text_indices, hashes)
    return hashes[is_distinct], text_indices[is_distinct]


def compute_similarity_sketches(
    hashes: np.ndarray, set_indices: np.ndarray, n_sets: int, size: int
) -> np.ndarray:
    """Compute a sketch of ``size`` coordinates for each set.

    Two sets match on a coordinate with probability equal to their Jaccard similarity.

    In each of the first ``size`` rounds, every element is hashed to a bin, and each bin keeps the
    minimum value from its earliest round. Each of the next ``size`` rounds sends all elements to
    one bin, so no bin stays empty. A set is done once its bins are full, which takes one round for
    large sets. Unlike one-permutation hashing, the coordinates satisfy Chernoff bounds for any set
    size.
    """
    bins = np.full((n_sets, size), _EMPTY_BIN, np.uint64)
    first_round = 0
    while len(hashes) and first_round < 2 * size:
        rounds = np.arange(
            first_round, min(2 * first_round + 1, 2 * size), dtype=np.uint64
        )[:, None]
        round_hashes = splitmix64(hashes + (rounds + np.uint64(1)) * ROLLING_HASH_BASE)
        hashed_bin = ((round_hashes >> _VALUE_BITS) * np.uint64(size)) >> (
            np.uint64(64) - _VALUE_BITS
        )
        target_bin = np.where(rounds < size, hashed_bin, rounds % np.uint64(size)).view(
            np.int64
        )
        values = (rounds << _VALUE_BITS) | (round_hashes & _VALUE_MASK)
        np.minimum.at(
            bins.ravel(), (set_indices * size + target_bin).ravel(), values.ravel()
        )
        has_empty_bins = (bins == _EMPTY_BIN).any(axis=1)[set_indices]
        hashes = hashes[has_empty_bins]
        set_indices = set_indices[has_empty_bins]
        first_round += len(rounds)
    return bins


def lsh_band_keys(sketches: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each band of ``band_size`` coordinates to an LSH key.

    Coordinates are salted by position, so keys match only for the same values in the same band.
    """
    salts = np.arange(sketches.shape[1], dtype=np.uint64) * ROLLING_HASH_BASE
    bands = splitmix64(sketches + salts).reshape(len(sketches), -1, band_size)
    return bands.sum(axis=2).view(np.int64)
