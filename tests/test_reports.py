"""Test the analytics reports on small inputs with hand-calculated expected results."""

import math
from datetime import date, datetime

from quotemill.analytics import (
    indices,
    market,
    performance,
    risk,
    sectors,
    technical,
    trading,
)
from quotemill.analytics.vectors import Period
from quotemill.operators.bars import filter_period_with_prior_close
from quotemill.operators.intraday import normalize_feed
from quotemill.schemas import INTRADAY_BARS, REF_ASSETS
from tests.builders import NAN, make_bars_df, make_df, january, collect_sorted_rows


def round_values(*values):
    return tuple(round(value, 6) for value in values)


def test_max_drawdown_and_drawdown_episodes(spark):
    bars_df = make_bars_df(
        spark, {"A": [10, 10, 5, 9, 10, 12, 11, 12, 9, 9], "UP": [1, 2, 3]}
    )
    assert collect_sorted_rows(risk.max_drawdown(bars_df)) == [
        ("A", 0.5, january(2), january(3), january(5), 0.25),
        ("UP", 0.0, None, None, None, 0.0),
    ]
    assert collect_sorted_rows(risk.drawdown_episodes(bars_df)) == [
        ("A", january(2), 0.5, january(3), january(5), 2),
        ("A", january(8), 0.25, january(9), None, 2),
    ]


def test_ema_is_seeded_with_first_close(spark):
    macd_df = technical.macd(make_bars_df(spark, {"A": [10, NAN, 23]}))
    expected_macd = 2 - 26 / 27
    assert collect_sorted_rows(macd_df, "ema_12", "ema_26", "macd", "macd_signal") == [
        (10, 10, 0, 0),
        round_values(12, 10 + 26 / 27, expected_macd, expected_macd / 5),
    ]


def test_rsi_is_100_without_losses_and_50_for_flat_prices(spark):
    closes = {"UP": list(range(1, 17)), "FLAT": [7] * 15, "YOUNG": [1] * 14}
    prices = {
        ticker: [float(close) for close in series] for ticker, series in closes.items()
    }
    result_df = technical.rsi_and_atr(
        make_bars_df(spark, closes, high=prices, low=prices)
    )
    assert collect_sorted_rows(result_df) == [
        ("FLAT", january(15), 50, 0),
        ("UP", january(15), 100, 1),
        ("UP", january(16), 100, 1),
    ]


def test_new_high_or_low_must_break_lookback_extreme_and_reports_its_latest_date(spark):
    bars_df = make_bars_df(spark, {"A": [9, 5, 5, 5, 6, 6, 4]})
    assert collect_sorted_rows(technical.find_new_highs_lows(bars_df, span_days=3)) == [
        ("A", january(5), "high", 6, 5, january(4)),
        ("A", january(7), "low", 4, 5, january(4)),
    ]


def test_value_at_risk_window_excludes_current_day(spark):
    var_df = risk.value_at_risk(
        make_bars_df(spark, {"A": [100, 90, 99, 49.5, 99]}), frame=2
    )
    assert collect_sorted_rows(var_df, "date", "var_95", "breach") == [
        (january(4), 0.1, True),
        (january(5), 0.5, False),
    ]


def test_beta_uses_date_aligned_returns(spark):
    index_closes = [1, 2, 8, 4, 3, 6]
    squared_closes = [value**2 for value in index_closes]
    bars_df = make_bars_df(
        spark,
        {"INDEX": index_closes, "A": [*squared_closes[:2], NAN, *squared_closes[3:]]},
    )
    assert collect_sorted_rows(risk.benchmark_beta(bars_df, "INDEX", min_pairs=4)) == [
        ("A", 4, 2, 0, 1)
    ]
    assert collect_sorted_rows(risk.rolling_correlation(bars_df, "INDEX", frame=4)) == [
        ("A", january(6), 1)
    ]


def test_equal_trailing_returns_share_a_rank(spark):
    bars_df = make_bars_df(
        spark, {"A": [1, 2], "B": [2, 4], "C": [1, 1], "NEW": [NAN, 5]}
    )
    ranked_df = performance.trailing_returns(bars_df, january(2), horizons=[1])
    assert collect_sorted_rows(ranked_df, "ticker", "period_return", "return_rank") == [
        ("A", 1, 1),
        ("B", 1, 1),
        ("C", 0, 3),
        ("NEW", None, None),
    ]


def test_top_movers_exclude_unchanged_prices_and_break_ties_by_ticker(spark):
    closes = {"B": [1, 2], "A": [1, 2], "C": [1, 1], "D": [2, 1]}
    bars_df = make_bars_df(
        spark, closes, asset_class=dict.fromkeys(closes, ["etf"] * 2)
    )
    assert collect_sorted_rows(
        market.top_movers(bars_df, places=1), "side", "ticker"
    ) == [
        ("gain", "A"),
        ("loss", "D"),
    ]


def test_leader_index_selects_constituents_from_previous_month(spark):
    closes = {"BIG": [1, 2, NAN], "MID": [1, 2, 8], "LATE": [1, 50, 99]}
    bars_df = make_bars_df(
        spark,
        closes,
        start=january(31),
        volume={"BIG": [9] * 3, "MID": [5] * 3, "LATE": [1, 999, 999]},
        asset_class=dict.fromkeys(closes, ["stock"] * 3),
    )
    assert collect_sorted_rows(
        indices.leader_index(bars_df, size=2), "date", "members", "index_level"
    ) == [
        (date(2024, 2, 1), 2, 200),
        (date(2024, 2, 2), 2, 400),
    ]


def test_asset_counts_as_delisted_only_after_long_inactivity(spark):
    closes = {"GONE": [1], "QUIET": [1, NAN, 1], "NEW": [NAN] * 31 + [1]}
    bars_df = make_bars_df(
        spark, closes, asset_class=dict.fromkeys(closes, ["crypto"] * 32)
    )
    assert collect_sorted_rows(indices.listing_changes(bars_df, date(2024, 2, 2))) == [
        ("crypto", january(1), 2, 1, 1),
        ("crypto", date(2024, 2, 1), 1, 0, 2),
    ]


def test_realized_volatility_uses_latest_bar_per_interval(spark):
    minute_closes = [(0, 1.0), (15, 7.0), (29, 9.0), (29, 2.0), (45, 8.0)]
    feed_records = [
        {"bar_id": bar_id, "bar_time": datetime(2024, 1, 1, 9, minute), "close": close}
        | {"ticker": "A", "source": "feed_a", "received_at": datetime(2024, 1, 2)}
        for bar_id, (minute, close) in enumerate(minute_closes)
    ]
    result_df = trading.realized_volatility(
        normalize_feed(make_df(spark, INTRADAY_BARS, feed_records))
    )
    assert collect_sorted_rows(result_df, "returns", "volatility", "largest_move") == [
        round_values(2, math.hypot(math.log(2), math.log(4)), math.log(4))
    ]


def test_period_filter_keeps_latest_prior_close_regardless_of_age(spark):
    bars_df = make_bars_df(spark, {"A": [1, 2, NAN, NAN, 3, 4, 5]})
    assert collect_sorted_rows(
        filter_period_with_prior_close(bars_df, january(5), january(6)), "date", "close"
    ) == [
        (january(2), 2),
        (january(5), 3),
        (january(6), 4),
    ]


def test_risk_parity_includes_every_sector_with_nonzero_volatility(spark):
    """Sectors have log returns of 1, 2, 3, etc. on separate days; FLAT has zero volatility."""
    closes = {f"S{n:02}": [NAN] * n + [1, math.exp(n + 1)] for n in range(40)} | {
        "FLAT": [1, 1]
    }
    dimension_df = make_df(
        spark, REF_ASSETS, [{"ticker": name, "sector": name} for name in closes]
    )
    period = Period(january(2), date(2024, 3, 1))
    weights_df = sectors.risk_parity(make_bars_df(spark, closes), dimension_df, period)
    assert collect_sorted_rows(weights_df, "sector", "volatility") == [
        (f"S{n:02}", round((n + 1) / math.sqrt(40), 6)) for n in range(40)
    ]
