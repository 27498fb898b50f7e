"""Asset co-movement: exact pairwise correlations, correlation clusters and market factor loadings."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from quotemill.analytics.pearson import (
    Series,
    pairwise_correlations,
    correlated_pair_mask,
)
from quotemill.analytics.vectors import (
    MIN_RETURNS,
    Period,
    has_enough_returns,
    non_constant_return_vectors,
    profile_matrix,
    return_vectors,
    get_ticker_array,
)
from quotemill.operators.bars import turnover
from quotemill.operators.dimension import with_sector
from quotemill.operators.graph import connected_components
from quotemill.operators.joins import prepare_lookup_table
from quotemill.operators.tiles import BLOCK_SIZE, compare_in_tiles, is_diagonal_tile
from quotemill.session import checkpoint


def _compute_tile_correlations(days: int, left: pa.Table, right: pa.Table) -> pa.Table:
    shared_days, correlations = pairwise_correlations(
        Series.of(left, days), Series.of(right, days)
    )
    rows, columns = np.nonzero(shared_days >= MIN_RETURNS)
    a = get_ticker_array(left)[rows]
    b = get_ticker_array(right)[columns]
    is_unique_pair = a < b if is_diagonal_tile(left) else np.full(len(a), True)
    return pa.table(
        {
            "ticker_a": pa.array(np.minimum(a, b)[is_unique_pair], pa.string()),
            "ticker_b": pa.array(np.maximum(a, b)[is_unique_pair], pa.string()),
            "shared_days": shared_days[rows, columns][is_unique_pair].astype("int32"),
            "correlation": pa.array(
                correlations[rows, columns][is_unique_pair], from_pandas=True
            ),
        }
    )


def leader_correlations(
    bars: DataFrame, period: Period, leaders: int = 200, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute correlations between the top tickers by turnover, for pairs with enough shared days."""
    most_traded = (
        return_vectors(bars, period, F.sum(turnover()).alias("turnover"))
        .where(col("turnover").isNotNull())
        .orderBy(desc("turnover"), "ticker")
        .limit(leaders)
        .where(has_enough_returns())
        .withColumn("board", lit("leaders"))
    )
    schema = "ticker_a string, ticker_b string, shared_days int, correlation double"
    kernel = partial(_compute_tile_correlations, period.days)
    return compare_in_tiles(
        checkpoint(most_traded), None, "board", kernel, schema, block_size
    )


def _propagate_min_labels(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Propagate minimum labels along a tile's edges until convergence; return left, then right."""
    no_edge_label = np.iinfo(left.dtype).max
    while True:
        right = np.minimum(
            right, np.where(adjacency, left[:, None], no_edge_label).min(axis=0)
        )
        next_left = np.minimum(
            left, np.where(adjacency, right, no_edge_label).min(axis=1)
        )
        if (next_left == left).all():
            return np.append(left, right)
        left = next_left


def _compute_spanning_edges(
    days: int, threshold: float, left: pa.Table, right: pa.Table
) -> pa.Table:
    """Return at most one edge per ticker, to the smallest ticker reachable within the tile."""
    adjacency = correlated_pair_mask(
        Series.of(left, days), Series.of(right, days), threshold
    )
    tickers, node_ids = np.unique(
        np.append(get_ticker_array(left), get_ticker_array(right)), return_inverse=True
    )
    min_labels = _propagate_min_labels(
        adjacency, *np.split(node_ids.astype("int32"), [left.num_rows])
    )
    is_relabelled = min_labels != node_ids
    return pa.table(
        {
            "a": pa.array(tickers[node_ids[is_relabelled]], pa.string()),
            "b": pa.array(tickers[min_labels[is_relabelled]], pa.string()),
        }
    )


def correlation_clusters(
    bars: DataFrame,
    dimension: DataFrame,
    period: Period,
    threshold: float = 0.7,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Cluster each sector's tickers into connected components of correlation >= ``threshold``.

    The result is exact. A cheap upper bound prunes most pairs before their correlation is computed.
    Each tile emits only the edges needed to preserve connectivity, so even a fully connected sector
    produces no more edges than tickers per tile.
    """
    vectors = checkpoint(
        with_sector(return_vectors(bars, period).where(has_enough_returns()), dimension)
    )
    kernel = partial(_compute_spanning_edges, period.days, threshold)
    edges = compare_in_tiles(
        vectors, None, "sector", kernel, "a string, b string", block_size
    )
    components = connected_components(
        vectors.select(col("ticker").alias("node"), "sector"), edges
    )
    cluster_sizes = components.groupBy("component").agg(
        count("*").alias("cluster_size")
    )
    return components.join(prepare_lookup_table(cluster_sizes), "component").select(
        col("node").alias("ticker"),
        "sector",
        col("component").alias("cluster_ticker"),
        "cluster_size",
    )


def _compute_partial_moments(
    days: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's days x days Gram matrix, with the column sums as an extra row."""
    moments = np.zeros((days + 1, days))
    for batch in batches:
        profiles = profile_matrix(batch, days)
        moments += np.vstack([profiles.T @ profiles, profiles.sum(axis=0)])
    nonzero_indices = np.flatnonzero(moments)
    yield pa.record_batch(
        {"cell": nonzero_indices, "total": moments.ravel()[nonzero_indices]}
    )


def _compute_loadings(
    factor: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        loading = profile_matrix(batch, len(factor)) @ factor
        yield pa.record_batch({"ticker": batch["ticker"], "loading": loading})


def market_factor_loadings(bars: DataFrame, period: Period) -> DataFrame:
    """Compute each ticker's loading on the first principal component of all return profiles.

    The component is derived from the days x days Gram matrix, which is summed across partitions.
    Its size depends only on the period, not on the number of tickers.
    """
    days = period.days
    vectors = checkpoint(non_constant_return_vectors(bars, period))
    totals = (
        vectors.mapInArrow(
            partial(_compute_partial_moments, days), "cell bigint, total double"
        )
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    moments = np.zeros((days + 1, days))
    moments.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    gram_matrix = moments[:-1]
    profile_sum = moments[-1]
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    factor = eigenvectors[:, -1] * (-1 if eigenvectors[:, -1] @ profile_sum < 0 else 1)
    # Every profile has unit norm, so the trace equals the number of tickers.
    explained_share = float(eigenvalues[-1] / max(np.trace(gram_matrix), 1))
    loadings = vectors.mapInArrow(
        partial(_compute_loadings, factor), "ticker string, loading double"
    )
    return loadings.withColumn("explained_share", lit(explained_share))
