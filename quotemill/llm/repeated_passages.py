"""Exact substring deduplication across documents, using suffix arrays to find maximal repeats.

A corpus-wide suffix array would mostly index text that occurs only once. Instead,
:mod:`quotemill.llm.anchors` first collects candidate spans (``stretches``), and each partition of
those gets an enhanced suffix array, whose LCP interval tree yields the maximal repeats and all
their occurrences.

An origin with too many spans for one partition is salted across several, with its own text
replicated to each. No document precedes the origin, so matches against it are final. The remainder,
such as the edits in a large cluster of near-duplicates, is searched again with full windows as
anchors.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lit,
    nullif,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from quotemill.llm.anchors import (
    POSITION_COLUMNS,
    AnchorConfig,
    PartitionSizes,
    find_shared_spans,
)
from quotemill.llm.columns import pack_row, unpack_row, text_or_empty
from quotemill.llm.exchange import spread
from quotemill.llm.suffix_arrays import SuffixIndex
from quotemill.operators.joins import broadcast_if_small, prepare_lookup_table
from quotemill.session import checkpoint, create_local_df

MIN_BYTES = 50
_MAX_DOC_ID = 2**63 - 1
_DOCUMENT_KEY_COLUMNS = list(POSITION_COLUMNS[:2])
_MATCH_SCHEMA = "doc bigint, text_hash bigint, start bigint, length bigint, repeat bigint, bytes binary"


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    sizes: PartitionSizes = PartitionSizes(),
) -> DataFrame:
    """Remove from ``text`` each ``min_bytes`` substring that occurs in a document with a lower id.

    Substrings are matched as UTF-8 bytes against the original input, so the first document to
    contain a passage keeps it. ``removed`` lists the maximal removed ranges as ``start`` and
    ``end`` byte offsets, and ``kept_bytes`` holds the exact remaining bytes. ``text`` is the same
    content without any characters split by a range boundary.

    A null text stays null and has no bytes. Texts are searched in full regardless of length, and
    repeats within a single document are kept. Ids must be integers. Rows with the same id are not
    deduplicated against each other, and null ids sort last. All rows are returned, and duplicate
    rows get identical results. Existing columns with the output names are overwritten. Empty input
    returns no rows.
    """
    removed_ranges = prepare_lookup_table(
        _merge_overlapping_spans(
            _find_repeats(docs, min_bytes, sizes, _Part.later_copies)
        )
    )
    rows = pack_row(docs, **_document_key()).join(
        removed_ranges, _DOCUMENT_KEY_COLUMNS, "left"
    )
    text = col("row.text")
    removed = col("removed")
    cleaned_columns = {
        "cut": _remove_byte_ranges(text, removed),
        "whole": _remove_byte_ranges(text, removed, whole_characters=True),
    }
    return unpack_row(
        rows.withColumns(cleaned_columns),
        text=col("whole"),
        removed=coalesce(removed, array()),
        kept_bytes=coalesce("cut", lit("")).cast("binary"),
    )


def maximal_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    sizes: PartitionSizes = PartitionSizes(),
) -> DataFrame:
    """Return every occurrence of the maximal repeats shared between documents.

    Each row has ``repeat`` (a hash of the repeated bytes), its ``length``, the ``doc_id`` and the
    byte offset ``start``. Repeats are maximal only within their candidate spans: one that crosses
    a chunk boundary, or whose earliest document changes partway, is reported as several overlapping
    repeats. Edge cases are handled as in :func:`remove_repeated_passages`, and duplicate rows count
    as one document.
    """
    matches = checkpoint(
        _find_repeats(docs, min_bytes, sizes, _Part.occurrences).distinct()
    )
    doc_hash = xxhash64(*_DOCUMENT_KEY_COLUMNS)
    repeat_flags = matches.groupBy("repeat").agg(
        (F.min(doc_hash) < F.max(doc_hash)).alias("is_shared")
    )
    shared = matches.join(
        prepare_lookup_table(repeat_flags.filter("is_shared")), "repeat"
    )
    doc_id = nullif(col("doc"), lit(_MAX_DOC_ID)).alias("doc_id")
    return shared.select("repeat", "length", doc_id, "start")


@dataclass(frozen=True)
class _Part:
    """One partition of candidate spans and its suffix array.

    ``docs`` holds the document id of each suffix, in suffix array order.
    """

    stretches: pa.Table
    index: SuffixIndex
    docs: np.ndarray
    min_bytes: int

    @classmethod
    def of(cls, stretches: pa.Table, min_bytes: int) -> "_Part":
        index = SuffixIndex.of(stretches["bytes"].to_pylist())
        doc_ids = stretches["doc"].to_numpy()[index.owners[index.suffixes]]
        return cls(
            stretches.drop_columns("bytes").combine_chunks(), index, doc_ids, min_bytes
        )

    def later_copies(self) -> Iterator[pa.RecordBatch]:
        """Yield the byte ranges covered by maximal repeats, except in each one's first document."""
        suffixes = self.index.suffixes
        lengths = np.zeros(len(self.docs), np.int64)
        for length, first, stop in self.index.maximal_repeats(self.min_bytes):
            doc_ids = self.docs[first:stop]
            max_lengths = lengths[first:stop]
            np.maximum(
                max_lengths, length, out=max_lengths, where=doc_ids > doc_ids.min()
            )
        match_ends = np.zeros(len(suffixes), np.int64)
        match_ends[suffixes] = suffixes + lengths
        yield self._findings(
            *_find_true_runs(
                np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
            )
        )

    def occurrences(self) -> Iterator[pa.RecordBatch]:
        """Yield one batch per maximal repeat, containing all its occurrences."""
        for length, first, stop in self.index.maximal_repeats(self.min_bytes):
            positions = self.index.suffixes[first:stop]
            repeat = xxh3_64_intdigest(self.index.spelled(positions[0], length)) >> 1
            yield self._findings(positions, np.full(len(positions), length), repeat)

    def unsettled(self) -> Iterator[pa.RecordBatch]:
        """Yield windows, with ``bytes``, that may match an earlier document in another partition."""
        index = self.index
        is_salted = self.stretches["is_dealt"].to_numpy()
        if not is_salted.any():
            return
        span_indices = index.owners[index.suffixes]
        is_group_start = index.common < self.min_bytes
        group_starts = np.flatnonzero(is_group_start)
        group_ids = np.cumsum(is_group_start) - 1
        is_resolved = np.logical_or.reduceat(~is_salted[span_indices], group_starts)[
            group_ids
        ]
        is_first = self.docs == np.minimum.reduceat(self.docs, group_starts)[group_ids]
        ends = np.append(index.starts[1:], len(span_indices))[span_indices]
        is_unresolved = np.zeros(len(span_indices), bool)
        is_unresolved[index.suffixes] = (
            is_first & ~is_resolved & (index.suffixes + self.min_bytes < ends)
        )
        positions, n_windows = _find_true_runs(is_unresolved)
        lengths = n_windows + self.min_bytes - 1
        yield self._findings(
            positions, lengths, None, list(map(index.spelled, positions, lengths))
        )

    def _findings(
        self,
        positions: np.ndarray,
        lengths: np.ndarray,
        repeat: int | None = None,
        substrings: list[bytes] | None = None,
    ) -> pa.RecordBatch:
        span_indices = self.index.owners[positions]
        columns = {
            name: self.stretches[name].to_numpy()[span_indices]
            for name in POSITION_COLUMNS
        }
        columns["start"] += positions - self.index.starts[span_indices]
        columns["length"] = lengths
        columns["repeat"] = pa.repeat(pa.scalar(repeat, pa.int64()), len(positions))
        columns["bytes"] = pa.array(substrings or [None] * len(positions), pa.binary())
        return pa.record_batch(columns)


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2] - boundaries[::2]


def _document_key() -> dict[str, Column]:
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID))
    return {"doc": doc_id, "text_hash": xxhash64(text_or_empty())}


def _split_into_pieces(docs: DataFrame, min_bytes: int, size: int) -> DataFrame:
    """Split texts into overlapping chunks of ``size`` windows, each window in exactly one chunk."""
    last_start = octet_length("whole") - min_bytes
    text_bytes = col("whole")

    def build_chunk(start: Column) -> Column:
        chunk_bytes = substring(text_bytes, start + 1, lit(size + min_bytes - 1))
        return struct(start.cast("bigint").alias("start"), chunk_bytes.alias("bytes"))

    texts = docs.select(*_document_key().values(), text_or_empty().cast("binary"))
    eligible_texts = texts.toDF(*_DOCUMENT_KEY_COLUMNS, "whole").filter(last_start >= 0)
    starts = sequence(lit(0), last_start, lit(size))
    return eligible_texts.select(
        *_DOCUMENT_KEY_COLUMNS, inline(transform(starts, build_chunk))
    )


def _in_parts(stretches: DataFrame, size: int) -> DataFrame | None:
    """Partition candidate spans by ``part``, salting skewed origins. Return None if there are none.

    ``is_dealt`` marks salted spans, which are not co-located with all other spans of their origin.
    """
    stretches = checkpoint(stretches)
    origin_sizes = checkpoint(
        stretches.groupBy("origin").agg(F.sum(octet_length("bytes")).alias("n"))
    )
    n_bytes, n_skewed = origin_sizes.agg(F.sum("n"), count_if(col("n") > size)).first()
    if not n_bytes:
        return None
    # Size salt buckets at a quarter of a partition, since several may hash to the same one.
    skewed_origins = origin_sizes.filter(col("n") > size).withColumn(
        "shares", ceil(4 * col("n") / size)
    )
    n_salts = coalesce("shares", lit(1))
    n_partitions = math.ceil(n_bytes / size)
    is_salted = (n_salts > 1) & (col("piece") != col("origin"))
    hashed_salt = array(pmod(xxhash64("piece", "start"), n_salts))
    salt = explode(
        when(is_salted, hashed_salt).otherwise(sequence(lit(0), n_salts - 1))
    )
    partitioned = (
        stretches.join(broadcast_if_small(skewed_origins, n_skewed), "origin", "left")
        .select(
            *POSITION_COLUMNS,
            "bytes",
            "origin",
            is_salted.alias("is_dealt"),
            salt.alias("share"),
        )
        .withColumn("part", pmod(xxhash64("origin", "share"), lit(n_partitions)))
        .drop("origin", "share")
    )
    return spread(partitioned, "part", n_partitions / 4)


def _find_repeats(
    docs: DataFrame,
    min_bytes: int,
    sizes: PartitionSizes,
    extract_matches: Callable[[_Part], Iterator[pa.RecordBatch]],
) -> DataFrame:
    """Apply ``extract_matches`` to every partition. Only hash collisions require a third pass."""
    if min_bytes < 1:
        raise ValueError("A repeat has at least one byte.")

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition = _Part.of(pa.Table.from_batches(list(batches)), min_bytes)
        yield from extract_matches(partition)
        yield from partition.unsettled()

    chunks = _split_into_pieces(docs, min_bytes, sizes.piece)
    pass_results = [create_local_df(docs.sparkSession, [], _MATCH_SCHEMA)]
    for pass_index in count():
        anchor_length = min_bytes if pass_index else math.ceil(0.6 * min_bytes)
        candidate_spans = find_shared_spans(
            chunks, AnchorConfig(min_bytes, anchor_length, pass_index), sizes
        )
        if (partitioned := _in_parts(candidate_spans, sizes.part)) is None:
            break
        pass_results.append(
            checkpoint(
                partitioned.groupBy("part").applyInArrow(
                    process_partition, _MATCH_SCHEMA
                )
            )
        )
        if (chunks := pass_results[-1].filter(col("bytes").isNotNull())).isEmpty():
            break
    return (
        reduce(lambda a, b: a.union(b), pass_results)
        .filter(col("bytes").isNull())
        .drop("bytes")
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``removed`` array per document."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select(*POSITION_COLUMNS, (col("start") + col("length")).alias("end"))
        .distinct()
        .withColumn("is_apart", col("start") > prev_max_end)
        .withColumn("run", count_if("is_apart").over(doc_window))
        .groupBy(*_DOCUMENT_KEY_COLUMNS, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("removed"))
    )


def _snap_to_char_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary from ``offset`` in the given direction."""

    def is_continuation_byte(position: Column) -> Column:
        return substring(data, position + 1, 1).between(lit(b"\x80"), lit(b"\xbf"))

    candidates = (offset + direction * step for step in range(4))
    return coalesce(
        *(when(~is_continuation_byte(position), position) for position in candidates),
        offset,
    )


def _remove_byte_ranges(
    text: Column, ranges: Column, whole_characters: bool = False
) -> Column:
    """Remove byte ``ranges`` from ``text``, optionally dropping any characters they split."""
    starts = array_prepend(ranges["end"], lit(0).cast("bigint"))
    ends = array_append(ranges["start"], octet_length(text).cast("bigint"))

    def extract_segments(data: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            if whole_characters:
                start = _snap_to_char_boundary(data, start, 1)
                end = _snap_to_char_boundary(data, end, -1)
            return substring(data, start + 1, end - start).cast("string")

        return zip_with(starts, ends, extract_segment)

    # Bind the text to a lambda variable so it is cast to binary once, not once per segment.
    segments = transform(array(text.cast("binary")), extract_segments)[0]
    return when(ranges.isNull(), text).otherwise(array_join(segments, ""))
