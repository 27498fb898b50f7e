"""Test correlations, factor loadings, peer search and sketches against brute-force pandas."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from quotemill.analytics import (
    activity,
    comovement,
    market,
    neighbours,
    queries,
    sectors,
)
from quotemill.analytics.vectors import Period
from quotemill.defaults import REPORT_DATE
from quotemill.operators.bars import get_positive_daily_bars
from quotemill.session import create_local_df
from quotemill.sources.datasets import read_table
from tests.builders import make_bars_df, collect_sorted_rows

START, DAYS = date(2025, 1, 1), 120
PERIOD = Period(START, START + timedelta(DAYS - 1))


@pytest.fixture(scope="module")
def closes():
    """Closes for 12 correlated ticker groups with gaps, plus flat, short and duplicate series."""
    rng = np.random.default_rng(2)
    factors = rng.normal(size=(12, DAYS)) + 0.5 * rng.normal(size=DAYS)
    noise = rng.uniform(0.4, 1.2, (240, 1)) * rng.normal(size=(240, DAYS))
    prices = 50 * np.exp(0.01 * (np.tile(factors, (20, 1)) + noise).cumsum(axis=1))
    prices[rng.random(prices.shape) < 0.03] = np.nan
    series = {f"T{i:03}": row for i, row in enumerate(prices)}
    return series | {"FLAT": np.ones(DAYS), "SHORT": prices[0][:40], "TWIN": prices[1]}


@pytest.fixture(scope="module")
def returns(closes):
    """Log returns, with one column per ticker that has at least 60 observations."""
    log_prices = {
        ticker: np.log(pd.Series(row).dropna()) for ticker, row in closes.items()
    }
    log_returns = pd.DataFrame(
        {ticker: series.diff() for ticker, series in log_prices.items()}
    )
    return log_returns.loc[:, log_returns.count() >= 60]


@pytest.fixture(scope="module")
def profiles(returns):
    centred = (returns - returns.mean()).fillna(0).drop(columns="FLAT")
    return centred / np.sqrt((centred**2).sum())


@pytest.fixture(scope="module")
def bars(spark, closes):
    return make_bars_df(
        spark, closes, START, volume={ticker: [1] * DAYS for ticker in closes}
    )


def test_leader_correlations_match_pandas_across_tiles(bars, returns):
    pairs = comovement.leader_correlations(
        bars, PERIOD, leaders=500, block_size=70
    ).toPandas()
    corr_matrix = returns.corr()
    assert len(pairs) == len(corr_matrix) * (len(corr_matrix) - 1) / 2
    assert (pairs.ticker_a < pairs.ticker_b).all() and not pairs.duplicated().any()
    expected = [corr_matrix.at[a, b] for a, b in zip(pairs.ticker_a, pairs.ticker_b)]
    np.testing.assert_allclose(pairs.correlation, expected, atol=1e-12)


@pytest.mark.parametrize("block_size", [25, 1_000])
def test_clusters_are_exact_for_any_block_size(spark, bars, returns, block_size):
    sector = pd.Series(
        {ticker: "small" if ticker.endswith("7") else "large" for ticker in returns}
    )
    adjacency = (returns.corr() >= 0.7).to_numpy() & (
        sector.to_numpy()[:, None] == sector.to_numpy()
    )
    reachable = np.linalg.matrix_power(
        adjacency | np.eye(len(sector), dtype=bool), len(sector)
    )
    expected = [
        (ticker, min(sector.index[row]), row.sum())
        for ticker, row in zip(returns, reachable)
    ]

    dimension_df = create_local_df(
        spark, sector.items(), "ticker string, sector string"
    )
    clusters_df = comovement.correlation_clusters(
        bars, dimension_df, PERIOD, block_size=block_size
    )
    assert collect_sorted_rows(
        clusters_df, "ticker", "cluster_ticker", "cluster_size"
    ) == sorted(expected)
    assert max(size for _, _, size in expected) > 10


def test_factor_loadings_match_svd(bars, profiles):
    loadings = (
        comovement.market_factor_loadings(bars, PERIOD).toPandas().set_index("ticker")
    )
    expected = profiles.T @ np.linalg.svd(profiles, full_matrices=False).U[:, 0]
    expected *= np.sign(expected.sum())
    assert set(loadings.index) == set(profiles)
    np.testing.assert_allclose(loadings.loading[expected.index], expected, atol=1e-9)
    np.testing.assert_allclose(loadings.explained_share, (expected**2).mean())


@pytest.mark.parametrize(
    "lists_per_root, least_recall", [(0.01, 1), (0.5, 0.95), (5, 0.95)]
)
def test_similar_assets_meets_minimum_recall(
    bars, profiles, lists_per_root, least_recall
):
    peers = neighbours.similar_assets(
        bars, PERIOD, lists_per_root=lists_per_root
    ).toPandas()
    similarity = (profiles.T @ profiles).mask(np.eye(profiles.shape[1], dtype=bool))
    fifth_best = similarity.apply(lambda column: column.nlargest(5).iloc[-1])
    exact_similarity = np.array(
        [similarity.at[pair] for pair in zip(peers.ticker, peers.peer)]
    )
    assert peers.groupby("ticker").peer.nunique().to_dict() == dict.fromkeys(
        profiles, 5
    )
    np.testing.assert_allclose(peers.similarity, exact_similarity, atol=1e-9)
    assert (exact_similarity >= fifth_best[peers.ticker] - 1e-12).mean() >= least_recall
    assert (
        peers.sort_values("place")
        .groupby("ticker")
        .similarity.is_monotonic_decreasing.all()
    )


def test_query_vectors_are_not_replicated_per_probed_list(spark, monkeypatch):
    original_compare = neighbours.compare_in_tiles
    query_counts = []

    def compare_spy(query_df, *args):
        query_counts.append(query_df.count())
        return original_compare(query_df, *args)

    monkeypatch.setattr(neighbours, "compare_in_tiles", compare_spy)
    prices = np.exp(
        np.random.default_rng(5).normal(size=(60, DAYS)).cumsum(axis=1) / 50
    )
    bars_df = make_bars_df(
        spark, {f"N{n:02}": series for n, series in enumerate(prices)}, START
    )
    peers_df = neighbours.similar_assets(bars_df, PERIOD, recall=1, lists_per_root=2)
    assert query_counts == [60]
    similarity = np.corrcoef(np.diff(np.log(prices))) - 2 * np.eye(60)
    top_peers = np.argsort(-similarity)[:, :5]
    expected = [
        (f"N{n:02}", k + 1, f"N{top_peers[n, k]:02}")
        for n in range(60)
        for k in range(5)
    ]
    assert collect_sorted_rows(peers_df, "ticker", "place", "peer") == expected

    # A small block size splits the index into several partitions and leaves some tiles
    # without query or candidate rows.
    monkeypatch.setattr(neighbours, "MAX_BLOCK_SIZE", 7)
    peers_df = neighbours.similar_assets(bars_df, PERIOD, recall=1, lists_per_root=2)
    assert collect_sorted_rows(peers_df, "ticker", "place", "peer") == expected


def test_similar_assets_returns_all_candidates_when_fewer_than_k(spark, closes):
    bars_df = make_bars_df(
        spark, {ticker: closes[ticker] for ticker in ("T000", "T001", "FLAT")}, START
    )
    assert collect_sorted_rows(
        neighbours.similar_assets(bars_df, PERIOD), "ticker", "place", "peer"
    ) == [
        ("T000", 1, "T001"),
        ("T001", 1, "T000"),
    ]


def test_sector_risk_contributions_are_equal(spark, odd_dir):
    weights = queries.sector_risk_parity(spark, odd_dir).toPandas().set_index("sector")
    index = queries.sector_index(spark, odd_dir).toPandas()
    year = Period.year_through(REPORT_DATE)
    year_index = index[index.date.between(year.start, year.end)]
    daily_returns = year_index.pivot(
        index="date", columns="sector", values="mean_log_return"
    ).fillna(0)
    risk_contributions = weights.weight * (daily_returns.cov() @ weights.weight)
    assert len(weights) > 1 and (weights.weight > 0).all()
    np.testing.assert_allclose(weights.weight.sum(), 1)
    np.testing.assert_allclose(risk_contributions, risk_contributions.mean(), rtol=1e-9)
    np.testing.assert_allclose(weights.volatility, daily_returns.std()[weights.index])


def test_risk_parity_with_negative_correlation_and_unequal_volatility():
    rng = np.random.default_rng(4)
    series = (
        np.outer([1, -1, 1, 1], rng.normal(size=300)) + 0.1 * rng.normal(size=(4, 300))
    ).T
    covariance = np.cov(series * [1e-4, 1, 0.1, 10], rowvar=False)
    weights = sectors.equal_risk_weights(covariance)
    risk_contributions = weights * (covariance @ weights)
    np.testing.assert_allclose(risk_contributions, risk_contributions.mean(), rtol=1e-8)


def test_approximate_percentiles_are_within_rank_error_bound(spark, odd_dir):
    bars_df = get_positive_daily_bars(
        read_table(spark, odd_dir, "raw_prices"), "asset_class"
    )
    bars_pdf = bars_df.toPandas().sort_values("date")
    closes = bars_pdf.groupby("ticker").close
    bars_pdf["change"] = closes.diff() / closes.shift()
    groups = (
        bars_pdf.dropna()
        .groupby(["asset_class", pd.to_datetime(bars_pdf.date).dt.year])
        .change
    )
    estimates = market.return_percentiles(bars_df).collect()
    assert len(estimates) == 7 * groups.ngroups
    for asset_class, year, percentile, count, estimate in estimates:
        changes = groups.get_group((asset_class, year))
        quantile = percentile / 100
        assert count == len(changes)
        assert (changes < estimate).sum() <= (quantile + 0.001) * count + 1
        assert (changes <= estimate).sum() >= (quantile - 0.001) * count - 1


def test_distinct_ticker_estimates_update_incrementally_and_ignore_duplicates(
    spark, warehouse
):
    def make_prices_df(start_id, end_id, day):
        columns = ("string(id) AS ticker", f"date'{day}' AS date", "1d AS close")
        return spark.range(start_id, end_id).selectExpr(
            *columns, "'stock' AS asset_class"
        )

    def collect_estimates():
        return collect_sorted_rows(
            activity.active_tickers(summaries.read()), "row_count", "active_tickers"
        )

    summaries = warehouse.table("summaries")
    activity.update_summaries(make_prices_df(0, 60_000, "2025-01-05"), summaries)
    activity.update_summaries(make_prices_df(50_000, 90_000, "2025-02-05"), summaries)
    row_counts, initial_estimates = zip(*collect_estimates())
    assert row_counts == (40_000, 60_000, 100_000)
    np.testing.assert_allclose(initial_estimates, [40_000, 60_000, 90_000], rtol=0.03)

    activity.update_summaries(make_prices_df(50_000, 90_000, "2025-02-05"), summaries)
    assert sorted(estimate for _, estimate in collect_estimates()) == list(
        initial_estimates
    )
