"""Minimizer-based search for corpus spans that may contain duplicate substrings.

A *window* is any substring of the minimum duplicate length. Its *anchor* (minimizer) is the minimum
hash of the shorter substrings inside it, so equal windows have equal anchors, and adjacent windows
usually do. Only anchors are compared across the corpus. Each duplicate anchor is assigned an
*origin*, the piece of text with the lowest ID that contains it. Consecutive windows with the same
origin form a *span*. All occurrences of a window therefore fall in spans with the same origin, a
long duplicate stays in one span, and unique text is filtered out. Hash collisions can only add
false positives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from quotemill.llm.arrays import (
    ROLLING_HASH_BASE,
    run_start_mask,
    to_list_array,
    splitmix64,
    slice_bounds,
    run_offsets,
)
from quotemill.llm.exchange import (
    FAN_OUT,
    PACKET_SCHEMA,
    Exchange,
    decode_packets,
    spread,
)
from quotemill.session import checkpoint

# Position of a piece: the document's ordering ID, its text hash, and the offset within that text.
POSITION_COLUMNS = ("doc", "text_hash", "start")
_PIECE_KEY_COLUMNS = (*POSITION_COLUMNS, "piece")
_CHUNK_SCHEMA = ", ".join(
    f"{name} array<bigint>" for name in (*_PIECE_KEY_COLUMNS, "length")
)
_SPAN_SCHEMA = (
    ", ".join(f"{name} bigint" for name in (*_PIECE_KEY_COLUMNS, "origin"))
    + ", bytes binary"
)
# Anchor hashes are truncated to this many bits more than are needed to index all windows.
_SPARE_BITS = 8
_CACHED_WINDOWS = 1 << 15
_NO_ORIGIN = -1


@dataclass(frozen=True)
class PartitionSizes:
    """Partitioning sizes in bytes of text. They do not affect which bytes count as duplicates.

    Texts are split into overlapping pieces, and pieces are batched into chunks. Each bucket
    compares the anchors of ``bucket`` bytes of text, and one suffix array is built per part.
    """

    piece: int = 32 << 10
    chunk: int = 4 << 20
    bucket: int = 16 << 20
    part: int = 1 << 19
    fan_out: int = FAN_OUT


@dataclass(frozen=True)
class AnchorConfig:
    """Window and anchor lengths in bytes, and the hash ``seed``."""

    window: int
    anchor: int
    seed: int = 0

    def of_windows(self, data: np.ndarray) -> np.ndarray:
        """Return each window's anchor, computing hashes and sliding minima by length doubling."""
        hashes = data + np.uint64(1)
        for step in _doubling_steps(self.anchor):
            extended = hashes[:-step] * (ROLLING_HASH_BASE + np.uint64(2 * self.seed))
            extended ^= extended >> np.uint64(29)
            hashes = np.add(extended, hashes[step:], out=extended)
        for step in _doubling_steps(self.window - self.anchor + 1):
            hashes = np.minimum(hashes[:-step], hashes[step:])
        return hashes


def find_shared_spans(
    pieces: DataFrame, config: AnchorConfig, sizes: PartitionSizes
) -> DataFrame:
    """Return the spans of ``pieces`` whose anchors occur more than once.

    The input has :data:`POSITION_COLUMNS` and ``bytes``. Each span has its own position and bytes,
    plus the IDs of its ``piece`` and its ``origin``. Anchors are deduplicated within each chunk,
    so a chunk sends one lookup request per distinct anchor.
    """

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bounds in slice_bounds(batch["bytes"], sizes.chunk):
                yield _build_chunk(batch[bounds].sort_by("doc"))

    indexed_df = pieces.select(
        *POSITION_COLUMNS, "bytes", monotonically_increasing_id().alias("piece")
    )
    chunks = checkpoint(
        indexed_df.mapInArrow(
            build_chunks, f"{_CHUNK_SCHEMA}, size bigint, data binary"
        )
    )
    n_chunks, n_bytes = chunks.agg(count("*"), coalesce(F.sum("size"), lit(0))).first()
    # An anchor shorter than its window is shared by about ten windows; a full-length one is not.
    bucket_bytes = sizes.bucket if config.anchor < config.window else sizes.bucket / 10
    request_exchange = Exchange(
        max(1, math.ceil(n_bytes / bucket_bytes)), sizes.fan_out
    )
    response_exchange = Exchange(max(1, n_chunks), sizes.fan_out)
    key_bits = min(n_bytes.bit_length() + _SPARE_BITS, 62)
    keys_per_bucket = -(-(1 << key_bits) // request_exchange.n_targets)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, source_id in enumerate(batch["home"].to_pylist()):
                keys, *payload = _Runs.of(batch, row, config, key_bits).first_holders()
                source_ids = np.full(len(keys), source_id)
                yield request_exchange.packets(
                    source_id, keys // keys_per_bucket, source_ids, keys, *payload
                )

    def resolve_requests(requests: pa.Table) -> pa.Table:
        duplicates = _resolve_origins(*decode_packets(requests)[1:])
        return pa.table(
            response_exchange.packets(requests["lane"][0].as_py(), *duplicates)
        )

    def extract_spans(local_chunks: pa.Table, responses: pa.Table) -> pa.Table:
        if not responses.num_rows:
            return pa.table({})
        _, keys, origins = decode_packets(responses)
        order = np.argsort(keys)
        runs = (
            _Runs.of(local_chunks, row, config, key_bits)
            for row in range(local_chunks.num_rows)
        )
        return pa.concat_tables(
            run.stretches(keys[order], origins[order]) for run in runs
        )

    keyed_chunks = chunks.withColumn(
        "home", pmod(xxhash64("piece"), lit(response_exchange.n_targets))
    )
    requests = request_exchange.delivered(
        keyed_chunks.mapInArrow(emit_requests, PACKET_SCHEMA)
    )
    buckets = spread(requests, "lane", request_exchange.n_targets).groupBy("lane")
    responses = response_exchange.delivered(
        buckets.applyInArrow(resolve_requests, PACKET_SCHEMA)
    )
    n_tasks = response_exchange.n_targets / 4
    return (
        spread(keyed_chunks, "home", n_tasks)
        .groupBy("home")
        .cogroup(spread(responses, "lane", n_tasks).groupBy("lane"))
        .applyInArrow(extract_spans, _SPAN_SCHEMA)
    )


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the increments that grow a length from 1 to ``length``, at most doubling each time."""
    current_length = 1
    while current_length < length:
        yield (step := min(current_length, length - current_length))
        current_length += step


def _build_chunk(pieces: pa.RecordBatch) -> pa.RecordBatch:
    metadata = {name: pieces[name] for name in _PIECE_KEY_COLUMNS}
    metadata["length"] = pc.binary_length(pieces["bytes"]).cast(pa.int64())
    data = b"".join(pieces["bytes"].to_pylist())
    list_columns = {
        name: to_list_array(values, [len(pieces)]) for name, values in metadata.items()
    }
    return pa.record_batch(
        list_columns | {"size": [len(data)], "data": [zstandard.compress(data, 3)]}
    )


@dataclass(frozen=True)
class _Runs:
    """A chunk's windows, run-length encoded by anchor as ``[firsts, stops)`` ranges in ``data``."""

    data: bytes
    labels: dict[str, np.ndarray]
    owners: np.ndarray
    firsts: np.ndarray
    stops: np.ndarray
    keys: np.ndarray
    window: int

    @classmethod
    def of(
        cls,
        chunks: pa.RecordBatch | pa.Table,
        row: int,
        config: AnchorConfig,
        key_bits: int,
    ) -> "_Runs":
        data = zstandard.decompress(chunks["data"][row].as_py())
        metadata = {
            name: chunks[name][row].values.to_numpy()
            for name in (*_PIECE_KEY_COLUMNS, "length")
        }
        offsets = run_offsets(metadata["length"])
        values = np.frombuffer(data, np.uint8)
        is_piece_start = np.zeros(len(data), bool)
        is_piece_start[offsets] = True
        starts, anchors = [], []
        for pos in range(0, len(data) - config.window + 1, _CACHED_WINDOWS):
            block = config.of_windows(
                values[pos : pos + _CACHED_WINDOWS + config.window - 1]
            )
            boundaries = np.flatnonzero(
                run_start_mask(block) | is_piece_start[pos : pos + len(block)]
            )
            starts.append(boundaries + pos)
            anchors.append(splitmix64(block[boundaries]) >> np.uint64(64 - key_bits))
        starts, keys = np.concatenate(starts), np.concatenate(anchors).view(np.int64)
        piece_indices = np.cumsum(is_piece_start[starts]) - 1
        limits = (offsets + metadata["length"] - config.window + 1)[piece_indices]
        stops = np.minimum(np.append(starts[1:], len(data)), limits)
        in_bounds = starts < limits
        runs = (column[in_bounds] for column in (piece_indices, starts, stops, keys))
        return cls(
            data,
            metadata | {"start": metadata["start"] - offsets},
            *runs,
            config.window,
        )

    def first_holders(self) -> tuple[np.ndarray, ...]:
        """Return each distinct key, its first document and piece IDs, and whether it repeats."""
        order = np.argsort(self.keys)
        group_starts = np.flatnonzero(run_start_mask(self.keys[order]))
        piece_indices = np.minimum.reduceat(self.owners[order], group_starts)
        is_repeated = np.diff(group_starts, append=len(order)) > 1
        first_ids = (self.labels[name][piece_indices] for name in ("doc", "piece"))
        return self.keys[order[group_starts]], *first_ids, is_repeated

    def stretches(
        self, shared_keys: np.ndarray, shared_origins: np.ndarray
    ) -> pa.Table:
        """Merge adjacent same-origin runs with keys in the sorted ``shared_keys`` into spans."""
        indices = np.searchsorted(shared_keys[:-1], self.keys)
        origins = np.where(
            shared_keys[indices] == self.keys, shared_origins[indices], _NO_ORIGIN
        )
        first_runs = np.flatnonzero(run_start_mask(self.owners, origins))
        last_runs = np.append(first_runs[1:], len(origins)) - 1
        first_runs, last_runs = (
            runs[origins[first_runs] != _NO_ORIGIN] for runs in (first_runs, last_runs)
        )
        starts = self.firsts[first_runs]
        ends = self.stops[last_runs] + self.window - 1
        columns = {
            name: self.labels[name][self.owners[first_runs]]
            for name in _PIECE_KEY_COLUMNS
        }
        span_bytes = [
            self.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return pa.table(
            columns
            | {"start": columns["start"] + starts, "origin": origins[first_runs]}
            | {"bytes": pa.array(span_bytes, pa.binary())}
        )


def _resolve_origins(
    source_ids: np.ndarray,
    keys: np.ndarray,
    doc_ids: np.ndarray,
    piece_ids: np.ndarray,
    is_repeated: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the source ID, key and origin of every request whose key occurs more than once."""
    order = np.argsort(keys)
    is_first = run_start_mask(keys[order])
    duplicates = order[
        ~(is_first & np.append(is_first[1:], True)) | (is_repeated[order] > 0)
    ]
    duplicates = duplicates[
        np.lexsort((piece_ids[duplicates], doc_ids[duplicates], keys[duplicates]))
    ]
    is_first = run_start_mask(keys[duplicates])
    return (
        source_ids[duplicates],
        keys[duplicates],
        piece_ids[duplicates[is_first]][np.cumsum(is_first) - 1],
    )
