"""Approximate nearest neighbour search for similar assets using an inverted file (IVF) index.

Return profiles are assigned to inverted lists around k-means centroids, and each ticker probes only
its nearest lists. The probe count is calibrated on the data: an exact search for a sample of
tickers shows which lists contain their true neighbours. Lists are grouped into a few shards (the
``shelf`` column), and a query is sent to each shard once, however many of its lists it probes.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    explode,
    get,
    lit,
    pmod,
    transform,
    xxhash64,
)

from quotemill.analytics.vectors import (
    Period,
    non_constant_return_vectors,
    profile_matrix,
    get_ticker_array,
)
from quotemill.operators.ranking import top_per_group
from quotemill.operators.tiles import BLOCK_SIZE, compare_in_tiles
from quotemill.session import checkpoint

log = logging.getLogger(__name__)

# Number of tickers sampled for the brute-force search that calibrates the index.
CALIBRATION_TICKERS = 400
# Maximum number of tickers on each side of a tile: about 170 MB for one year of returns.
MAX_BLOCK_SIZE = 50_000
# List sizes are skewed, so shards target only this fraction of a block.
_SHARD_FILL_FACTOR = 0.75
_KMEANS_ITERATIONS = 3
# Floating-point sums vary slightly between runs. Rounding keeps the centroids deterministic.
_DECIMALS = 8
_MATCH_SCHEMA = "ticker string, peer string, similarity double"


@dataclass(frozen=True)
class _IVFIndex:
    """Inverted file index: centroids, list sizes and the number of lists to probe per query."""

    centres: np.ndarray
    sizes: np.ndarray
    probes: int = 1

    def nearest_first(self, profiles: np.ndarray) -> np.ndarray:
        return np.argsort(-(profiles @ self.centres.T), axis=1, kind="stable")


def _compute_partial_list_sums(
    index: _IVFIndex, seeding: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum one partition's profiles per inverted list, with the member count as an extra column."""
    n_lists, days = index.centres.shape
    sums = np.zeros((n_lists, days + 1))
    for batch in batches:
        profiles = profile_matrix(batch, days)
        list_ids = (
            batch["seed"].to_numpy()
            if seeding
            else (profiles @ index.centres.T).argmax(axis=1)
        )
        np.add.at(sums, list_ids, np.column_stack([profiles, np.ones(len(profiles))]))
    nonzero_indices = np.flatnonzero(sums)
    yield pa.record_batch(
        {"cell": nonzero_indices, "total": sums.ravel()[nonzero_indices]}
    )


def _train_index(vectors: DataFrame, n_lists: int, days: int) -> _IVFIndex:
    """Run spherical k-means on all profiles, with initial assignments based on the ticker hash.

    The last iteration only computes the final list sizes.
    """
    seeded = vectors.withColumn("seed", pmod(xxhash64("ticker"), lit(n_lists)))
    centroids = np.zeros((n_lists, days))
    for iteration in range(_KMEANS_ITERATIONS + 1):
        index = _IVFIndex(centroids, np.zeros(n_lists))
        totals = (
            seeded.mapInArrow(
                partial(_compute_partial_list_sums, index, iteration == 0),
                "cell bigint, total double",
            )
            .groupBy("cell")
            .agg(F.round(F.sum("total"), _DECIMALS).alias("total"))
            .toArrow()
        )
        sums = np.zeros((n_lists, days + 1))
        sums.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
        norms = np.linalg.norm(sums[:, :-1], axis=1, keepdims=True)
        centroids = sums[:, :-1] / np.where(norms > 0, norms, 1)
    return replace(index, sizes=sums[:, -1])


def _top_k_indices(similarity: np.ndarray, peers: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``peers + 1`` values, allowing for a self-match."""
    k = min(peers + 1, similarity.shape[1])
    columns = np.argpartition(-similarity, k - 1, axis=1)[:, :k].ravel()
    return np.repeat(np.arange(len(similarity)), k), columns


def _find_top_matches(
    days: int, peers: int, seekers: pa.Table, members: pa.Table
) -> pa.Table:
    """Find the most similar ``members`` for each query in ``seekers``, excluding self-matches."""
    query_tickers = get_ticker_array(seekers)
    member_tickers = get_ticker_array(members)
    similarity = profile_matrix(seekers, days) @ profile_matrix(members, days).T
    rows, columns = _top_k_indices(similarity, peers)
    tickers = query_tickers[rows]
    matches = member_tickers[columns]
    pairs = pa.table(
        {"ticker": tickers, "peer": matches, "similarity": similarity[rows, columns]}
    )
    return pairs.filter(tickers != matches)


def _iter_blocks(table: pa.Table) -> Iterator[pa.Table]:
    return (
        table.slice(start, BLOCK_SIZE) for start in range(0, len(table), BLOCK_SIZE)
    )


def _search_shard(
    days: int, peers: int, seekers: pa.Table, members: pa.Table
) -> pa.Table:
    """Find each query's top matches in its probed ``lists`` on one shard, excluding self-matches."""
    list_blocks = [
        (list_id, get_ticker_array(block), profile_matrix(block, days))
        for list_id in pc.unique(members["list"]).to_pylist()
        for block in _iter_blocks(members.filter(pc.equal(members["list"], list_id)))
    ]
    empty_tickers = pa.array([], pa.string())
    results = [
        pa.table(
            {"ticker": empty_tickers, "peer": empty_tickers, "similarity": np.empty(0)}
        )
    ]
    for block in _iter_blocks(seekers):
        query_tickers = get_ticker_array(block)
        query_profiles = profile_matrix(block, days)
        probe_list_ids = np.asarray(pc.list_flatten(block["lists"]))
        probe_rows = np.repeat(
            np.arange(len(query_tickers)),
            np.asarray(pc.list_value_length(block["lists"])),
        )
        matches = []
        for list_id, member_tickers, member_profiles in list_blocks:
            if len(query_rows := probe_rows[probe_list_ids == list_id]):
                similarity = query_profiles[query_rows] @ member_profiles.T
                rows, columns = _top_k_indices(similarity, peers)
                matches.append(
                    (
                        query_rows[rows],
                        member_tickers[columns],
                        similarity[rows, columns],
                    )
                )
        if matches:
            results.append(
                _prune_matches(
                    query_tickers, peers, *map(np.concatenate, zip(*matches))
                )
            )
    return pa.concat_tables(results)


def _prune_matches(
    query_tickers: np.ndarray,
    peers: int,
    rows: np.ndarray,
    peer_tickers: np.ndarray,
    similarity: np.ndarray,
) -> pa.Table:
    """Drop self-matches and keep the top ``peers`` matches for each query ticker."""
    ticker_cols = {
        "ticker": pa.array(query_tickers[rows], pa.string()),
        "peer": pa.array(peer_tickers, pa.string()),
    }
    pairs = pa.table(ticker_cols | {"similarity": similarity, "row": rows}).filter(
        query_tickers[rows] != peer_tickers
    )
    sort_keys = {"row": "ascending", "similarity": "descending", "peer": "ascending"}
    pairs = pairs.sort_by(list(sort_keys.items()))
    rows = pairs["row"].to_numpy()
    return pairs.filter(
        np.arange(len(rows)) - np.searchsorted(rows, rows) < peers
    ).drop("row")


def _assign_to_shards(
    indexed_vectors: DataFrame, n_shards: int
) -> tuple[DataFrame, DataFrame]:
    """Return query rows, one per probed shard, and member rows, on their nearest list's shard."""
    probed_shards = array_distinct(
        transform("lists", lambda list_id: list_id % n_shards)
    )
    queries = indexed_vectors.withColumn("shelf", explode(probed_shards)).withColumn(
        "lists", F.filter("lists", lambda list_id: list_id % n_shards == col("shelf"))
    )
    nearest_list = get("lists", 0)
    return queries, indexed_vectors.withColumns(
        {"list": nearest_list, "shelf": nearest_list % n_shards}
    ).drop("lists")


def _rank_matches(matches: DataFrame, peers: int) -> DataFrame:
    return top_per_group(matches, ["ticker"], [desc("similarity"), "peer"], peers)


def _calibrate_probes(
    index: _IVFIndex, vectors: DataFrame, seekers: pa.Table, peers: int, recall: float
) -> _IVFIndex:
    """Return the index with the probe count needed to reach ``recall`` on the sample ``seekers``."""
    days = index.centres.shape[1]
    list_ranks = (
        np.argsort(index.nearest_first(profile_matrix(seekers, days)), axis=1) + 1
    )
    row_by_ticker = {
        ticker: row for row, ticker in enumerate(get_ticker_array(seekers))
    }

    def exact_search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            list_ids = index.nearest_first(profile_matrix(batch, days))[:, 0]
            list_by_ticker = dict(zip(get_ticker_array(batch), list_ids))
            matches = _find_top_matches(days, peers, seekers, batch)
            pairs = zip(matches["ticker"].to_pylist(), matches["peer"].to_pylist())
            probes = [
                list_ranks[row_by_ticker[ticker], list_by_ticker[peer]]
                for ticker, peer in pairs
            ]
            yield from matches.append_column(
                "probe", pa.array(probes, pa.int64())
            ).to_batches()

    true_peers = _rank_matches(
        vectors.mapInArrow(exact_search, f"{_MATCH_SCHEMA}, probe bigint"), peers
    )
    required_probes = true_peers.select("probe").toArrow()["probe"].to_numpy()
    probes = (
        np.quantile(required_probes, recall, method="higher")
        if len(required_probes)
        else 1
    )
    return replace(index, probes=int(probes))


def _add_probe_lists(
    index: _IVFIndex, peers: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add the lists to probe, nearest first, extended if needed to cover ``peers`` other tickers."""
    for batch in batches:
        ranked_lists = index.nearest_first(
            profile_matrix(batch, index.centres.shape[1])
        )
        too_few_candidates = np.cumsum(index.sizes[ranked_lists], axis=1) <= peers
        probe_counts = np.maximum(too_few_candidates.sum(axis=1) + 1, index.probes)
        probe_lists = [
            list_ids[:count] for list_ids, count in zip(ranked_lists, probe_counts)
        ]
        yield batch.append_column("lists", pa.array(probe_lists, pa.list_(pa.int64())))


def similar_assets(
    bars: DataFrame,
    period: Period,
    peers: int = 5,
    recall: float = 0.97,
    lists_per_root: float = 0.5,
) -> DataFrame:
    """Find each ticker's ``peers`` nearest neighbours by the dot product of their return profiles.

    The search is approximate and targets the given ``recall``, but reported similarities are exact.
    The number of inverted lists is ``lists_per_root`` times the square root of the ticker count.
    """
    vectors = checkpoint(non_constant_return_vectors(bars, period))
    n_tickers = vectors.count()
    n_lists = max(math.ceil(lists_per_root * math.sqrt(n_tickers)), 1)
    sample_queries = (
        vectors.orderBy(xxhash64("ticker", lit(1))).limit(CALIBRATION_TICKERS).toArrow()
    )
    index = _calibrate_probes(
        _train_index(vectors, n_lists, period.days),
        vectors,
        sample_queries,
        peers,
        recall,
    )
    log.info("Searching %d of %d lists per ticker", index.probes, n_lists)
    schema = f"{vectors.schema.toDDL()}, lists array<bigint>"
    indexed_vectors = checkpoint(
        vectors.mapInArrow(partial(_add_probe_lists, index, peers), schema)
    )
    # Each ticker is replicated once per block, so use just enough blocks to keep all cores busy.
    n_blocks = math.ceil(math.sqrt(bars.sparkSession.sparkContext.defaultParallelism))
    block_size = min(max(math.ceil(n_tickers / n_blocks), BLOCK_SIZE), MAX_BLOCK_SIZE)
    n_shards = max(math.ceil(n_tickers / (_SHARD_FILL_FACTOR * block_size)), 1)
    kernel = partial(_search_shard, period.days, peers)
    matches = compare_in_tiles(
        *_assign_to_shards(indexed_vectors, n_shards),
        "shelf",
        kernel,
        _MATCH_SCHEMA,
        block_size,
    )
    return _rank_matches(matches, peers).select("ticker", "place", "peer", "similarity")
