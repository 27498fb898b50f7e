"""NumPy and Arrow helpers for vectorized text processing on executors."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from quotemill.llm.columns import text_or_empty

SLICE_BYTES = 1 << 20
# Fixed per-row overhead, so that a slice of empty texts also has a bounded size.
_ROW_OVERHEAD_BYTES = 256
# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection of 64-bit values with full avalanche."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def run_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated run (the exclusive prefix sum of ``counts``)."""
    return np.cumsum(counts) - counts


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and the length of each list."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )


def slice_bounds(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about ``target_bytes`` to bound memory use."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    boundaries = np.flatnonzero(np.diff(run_offsets(lengths) // target_bytes)) + 1
    return (
        slice(int(start), int(stop))
        for start, stop in pairwise([0, *boundaries, len(texts)])
    )


def apply_text_kernel(
    kernel: Callable[[pa.Array], Mapping[str, object]], schema: str
) -> Column:
    """Apply ``kernel`` as a struct-valued Arrow UDF. Only the ``text`` column is sent to Python."""
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def apply_kernel(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        batches = (
            pa.record_batch(kernel(texts[bounds]), arrow_schema)
            for bounds in slice_bounds(texts)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return arrow_udf(apply_kernel, return_type)(text_or_empty())


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode the texts to Python strings, using the replacement character for invalid UTF-8."""
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") for text in encoded]


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened and dictionary-encoded with a shared vocabulary."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace.

        ``owners`` holds each word's text index, and ``counts`` holds each text's word count.
        """
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_nonempty = pc.binary_length(tokens).to_numpy() > 0
        encoded = pc.dictionary_encode(tokens.filter(is_nonempty))
        text_indices = pc.list_parent_indices(token_lists).to_numpy()[is_nonempty]
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_indices, counts)

    def places(self) -> np.ndarray:
        """Return each word's 0-based position within its text."""
        return np.arange(len(self.ids)) - run_offsets(self.counts)[self.owners]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.ids]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def extend_ngram_hashes(
    hashes: np.ndarray, tokens: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Compute the (n+1)-gram hashes from the hashes of the n-grams ending at each token.

    N-grams are truncated at the start of a text.
    """
    extended = np.roll(hashes, 1) * ROLLING_HASH_BASE
    extended[positions == 0] = 0
    extended += tokens
    return extended


def run_start_mask(*sorted_keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous one in any key."""
    is_start = np.zeros(len(sorted_keys[0]), bool)
    is_start[:1] = True
    for keys in sorted_keys:
        is_start[1:] |= keys[1:] != keys[:-1]
    return is_start
