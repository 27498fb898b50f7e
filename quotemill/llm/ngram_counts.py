"""Training-set counts of the n-grams ending at each token of a corpus.

Shuffling one row per n-gram would be too expensive, so texts are packed into chunks of about a
million tokens. Each chunk sends its distinct n-gram hashes and local training counts to buckets
partitioned by hash range, using :mod:`quotemill.llm.exchange`. Each bucket sums the counts and
returns the totals to each chunk in request order. An n-gram is shuffled once per chunk regardless
of its frequency, and no n-grams are pruned.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from quotemill.llm.arrays import (
    Words,
    to_list_array,
    extend_ngram_hashes,
    splitmix64,
    slice_bounds,
    run_offsets,
    hash_strings,
)
from quotemill.llm.columns import text_or_empty
from quotemill.llm.exchange import (
    FAN_OUT,
    PACKET_SCHEMA,
    Exchange,
    pack_integers,
    decode_packets,
    spread,
    unpack_integers,
)
from quotemill.operators.joins import broadcast_if_small
from quotemill.session import checkpoint

CHUNK_BYTES = 8 << 20
BUCKET_TOKENS = 600_000
_TEXT_METADATA_COLUMNS = ["doc_ids", "training", "lengths"]


def iter_chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each chunk in a partition as a single-row batch."""
    return (batch.slice(row, 1) for batch in batches for row in range(batch.num_rows))


def get_text_values(chunk: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    """Return the chunk's list column ``name`` as an array with one value per text."""
    return chunk[name][0].values.to_numpy(zero_copy_only=False)


def count_ngrams_by_chunk(docs: DataFrame, training: Column, order: int) -> DataFrame:
    """Count n-grams and return one row per chunk.

    Each row has the ``doc_ids``, ``training`` flags and ``lengths`` of the chunk's texts. A text is
    tokenized into ASCII-lowercased words followed by an end-of-text token. ``totals`` and ``owns``
    hold one packed array per n-gram length, giving each token's n-gram count across all training
    texts and within its own text, respectively. ``new_types`` sums to the number of distinct
    training tokens.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    metadata_schema = (
        f"doc_ids array<{id_type}>, training array<boolean>, lengths array<bigint>"
    )
    chunks_df = checkpoint(
        docs.select("doc_id", text_or_empty().alias("text"), training.alias("training"))
        .mapInArrow(
            _tokenize_chunks,
            f"{metadata_schema}, n_tokens bigint, vocabulary binary, tokens binary",
        )
        .withColumns(
            {"task": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    partition_stats_df = checkpoint(
        chunks_df.groupBy("task").agg(F.sum("n_tokens"), count("*"), F.max("serial"))
    ).toDF("task", "n_tokens", "n_chunks", "last_serial")
    n_tokens, n_chunks = (
        n or 1
        for n in partition_stats_df.agg(F.sum("n_tokens"), F.sum("n_chunks")).first()
    )
    id_offset = F.sum("n_chunks").over(Window.orderBy("task")) - 1 - col("last_serial")
    offsets_df = broadcast_if_small(
        partition_stats_df.select("task", id_offset.alias("shift")), n_chunks
    )
    chunks_df = chunks_df.join(offsets_df, "task").withColumn(
        "chunk", col("serial") + col("shift")
    )
    n_buckets = math.ceil(n_tokens / BUCKET_TOKENS)
    request_exchange = Exchange(order * n_buckets, FAN_OUT)
    response_exchange = Exchange(n_chunks, FAN_OUT)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunk_rows(batches):
            chunk_id = chunk["chunk"][0].as_py()
            for buckets, *columns in _build_count_requests(chunk, order, n_buckets):
                yield request_exchange.packets(
                    chunk_id, buckets, np.full(len(buckets), chunk_id), *columns
                )

    def aggregate_counts(requests: pa.Table) -> pa.Table:
        buckets, chunk_ids, keys, counts = decode_packets(requests)
        _, key_indices = np.unique(keys, return_inverse=True)
        totals = np.bincount(key_indices, counts).astype(np.int64)
        new_types = np.zeros_like(keys)
        new_types[0] = np.count_nonzero(totals) if buckets[0] < n_buckets else 0
        return pa.table(
            response_exchange.packets(
                buckets[0], chunk_ids, buckets, totals[key_indices], new_types
            )
        )

    def attach_counts(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        return _with_counts(chunk, responses, order)

    requests_df = request_exchange.delivered(
        chunks_df.mapInArrow(emit_requests, PACKET_SCHEMA)
    )
    requests_by_bucket = spread(requests_df, "lane", n_buckets / 3).groupBy("lane")
    responses_df = response_exchange.delivered(
        requests_by_bucket.applyInArrow(aggregate_counts, PACKET_SCHEMA)
    )
    counts_schema = "new_types bigint, totals array<binary>, owns array<binary>"
    return (
        spread(chunks_df, "chunk", n_chunks / 2)
        .groupBy("chunk")
        .cogroup(spread(responses_df, "lane", n_chunks / 2).groupBy("lane"))
        .applyInArrow(attach_counts, f"{metadata_schema}, {counts_schema}")
    )


def _tokenize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_slice in slice_bounds(batch["text"], CHUNK_BYTES):
            rows = batch[chunk_slice]
            words = Words.of(pc.ascii_lower(rows["text"]))
            # Use the empty string as the end-of-text token, since it cannot collide with a word.
            hashes = np.append(
                hash_strings(words.vocabulary), hash_strings(pa.array([""]))
            )
            token_ids = np.insert(
                words.ids, np.cumsum(words.counts), len(words.vocabulary)
            )
            frequency_order = np.argsort(-np.bincount(token_ids), kind="stable")
            columns = [rows["doc_id"], rows["training"], words.counts + 1]
            yield pa.record_batch(
                {
                    name: to_list_array(values, [len(rows)])
                    for name, values in zip(_TEXT_METADATA_COLUMNS, columns)
                }
                | {
                    "n_tokens": [len(token_ids)],
                    "vocabulary": [hashes[frequency_order].tobytes()],
                    "tokens": [pack_integers(np.argsort(frequency_order)[token_ids])],
                }
            )


def _iter_distinct_ngrams(
    chunk: pa.RecordBatch | pa.Table, order: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each n-gram length, yield the sorted distinct hashes and each token's index into them."""
    lengths = get_text_values(chunk, "lengths")
    token_ids = unpack_integers(chunk["tokens"][0].as_py())
    vocabulary = np.frombuffer(chunk["vocabulary"][0].as_py(), np.uint64)
    keys, key_indices = np.unique(vocabulary, return_inverse=True)
    yield keys, key_indices[token_ids]
    hashes = tokens = vocabulary[token_ids]
    positions = np.arange(len(token_ids)) - np.repeat(run_offsets(lengths), lengths)
    for _ in range(order - 1):
        hashes = splitmix64(extend_ngram_hashes(hashes, tokens, positions))
        yield np.unique(hashes, return_inverse=True)


def _build_count_requests(
    chunk: pa.RecordBatch, order: int, n_buckets: int
) -> Iterator[tuple]:
    """For each n-gram length, yield the buckets, distinct hashes and training counts in hash order."""
    is_training = np.repeat(
        get_text_values(chunk, "training"), get_text_values(chunk, "lengths")
    )
    for n, (keys, key_indices) in enumerate(_iter_distinct_ngrams(chunk, order)):
        buckets = ((keys >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(32)
        counts = np.bincount(key_indices[is_training], minlength=len(keys))
        yield buckets.view(np.int64) + n * n_buckets, keys, counts


def _restore_request_order(responses: pa.Table) -> tuple[np.ndarray, int]:
    _, buckets, totals, new_types = decode_packets(responses)
    return totals[np.argsort(buckets, kind="stable")], new_types.sum()


def _with_counts(chunk: pa.Table, responses: pa.Table, order: int) -> pa.Table:
    ngram_totals, new_types = _restore_request_order(responses)
    lengths = get_text_values(chunk, "lengths")
    text_indices = np.repeat(np.arange(len(lengths)), lengths)
    total_counts, in_text_counts = [], []
    for keys, key_indices in _iter_distinct_ngrams(chunk, order):
        total_counts.append(pack_integers(ngram_totals[key_indices]))
        ngram_totals = ngram_totals[len(keys) :]
        _, inverse, counts = np.unique(
            text_indices * len(keys) + key_indices, False, True, True
        )
        in_text_counts.append(pack_integers(counts[inverse]))
    count_columns = {
        "new_types": [new_types],
        "totals": [total_counts],
        "owns": [in_text_counts],
    }
    return pa.table(
        {name: chunk[name] for name in _TEXT_METADATA_COLUMNS} | count_columns
    )
