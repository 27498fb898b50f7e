"""Test report window bounds, ties and thresholds against hand-computed values instead of SQL."""

import math
from datetime import date, datetime, timedelta
from itertools import accumulate

import pytest

from quotemill.analytics.risk import value_at_risk_backtest
from quotemill.plans.dimension import write_history
from quotemill.registry import get_report_queries
from quotemill.schemas import INPUT_TABLES
from tests.builders import NAN, make_df, january, landed, collect_sorted_rows

RISE_AND_FALL = [10] * 30 + [40, 1, 1, 1, 1]


def make_daily_records(
    ticker, closes, start=date(2024, 1, 1), asset_class="crypto", **columns
):
    """Build one raw price record per day, skipping days whose close is NaN."""
    return [
        landed(ticker, start + timedelta(n), float(close), asset_class=asset_class)
        | {name: values[n] for name, values in columns.items()}
        for n, close in enumerate(closes)
        if close == close
    ]


def make_records_for_dates(ticker, closes_by_date):
    return [landed(ticker, day, float(close)) for day, close in closes_by_date.items()]


def make_alternating_closes(log_return, n_bars):
    """Return closes whose log returns alternate between ``log_return`` and its negative."""
    return [math.exp(log_return * (n % 2)) for n in range(n_bars)]


def make_corporate_action(
    action_id, ticker, action_type, ex_date, amount=None, new_ticker=None
):
    action = {"action_id": action_id, "ticker": ticker, "action_type": action_type}
    return action | {"ex_date": ex_date, "amount": amount, "new_ticker": new_ticker}


def edit(edit_id, ticker, day, risk_level=None):
    edit_type = "upsert" if risk_level else "delete"
    record = {
        "edit_id": edit_id,
        "ticker": ticker,
        "edit_type": edit_type,
        "risk_level": risk_level,
    }
    return record | {"edited_at": datetime(2024, 1, day, 23, 59)}


def round_rows(*rows):
    return [
        tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in rows
    ]


@pytest.fixture
def report(spark):
    """Run a report on raw prices and any tables passed by keyword; all other inputs are empty."""

    def run_report(name, raw_prices, params=None, **extra_tables):
        records_by_table = {"raw_prices": raw_prices, **extra_tables}
        tables = {
            n: make_df(spark, schema, records_by_table.get(n, []))
            for n, schema in INPUT_TABLES.items()
        }
        return get_report_queries()[name](spark, tables, **(params or {}))

    return run_report


def test_initial_direction_is_not_a_crossover(report):
    assert collect_sorted_rows(
        report("ma_crossovers", make_daily_records("A", RISE_AND_FALL))
    ) == round_rows(("A", date(2024, 2, 4), "down", 1, 64 / 7, 9.8))


def test_strategy_position_starts_on_bar_after_signal(report):
    raw = make_daily_records("A", [*RISE_AND_FALL, 2]) + make_daily_records(
        "SHORT", range(1, 31)
    )
    assert collect_sorted_rows(report("crossover_strategy_returns", raw)) == [
        ("A", 6, 4, 1, 0.025, 0.2)
    ]


def test_bollinger_bands_use_twenty_closes_and_population_stddev(report):
    raw = make_daily_records("A", [99] + [9, 11] * 10) + make_daily_records(
        "B", [10] * 19 + [30]
    )
    bands_df = report("bollinger_bands", raw + make_daily_records("C", [3] * 20))
    assert bands_df.count() == 4
    latest_df = bands_df.filter("ticker <> 'A' OR date = '2024-01-21'")
    assert collect_sorted_rows(
        latest_df, "ticker", "middle_band", "upper_band", "band_position"
    ) == round_rows(
        ("A", 10, 12, "inside"),
        ("B", 11, 11 + 2 * math.sqrt(19), "above"),
        ("C", 3, 3, "inside"),
    )


def test_calendar_windows_span_seven_and_thirty_days(report):
    raw = make_records_for_dates(
        "A", {january(d): c for d, c in {1: 10, 7: 20, 8: 40, 30: 0, 31: 5}.items()}
    )
    assert collect_sorted_rows(
        report("calendar_window_indicators", raw).drop("ticker")
    ) == round_rows(
        (january(1), 10, 10, 1, None),
        (january(7), 15, 15, 2, None),
        (january(8), 30, 70 / 3, 3, 0),
        (january(30), 0, 17.5, 4, math.sqrt(4 / 3)),
        (january(31), 2.5, 16.25, 4, math.sqrt(4 / 3)),
    )


def test_volume_indicators_handle_window_bounds_and_missing_volumes(report):
    raw = make_daily_records("A", [10, 12, 12, 8], volume=[None, 10, -5, 30])
    raw += make_daily_records("B", [2] + [1] * 31, volume=[1_000] + [1] * 31)
    rows = [row[2:] for row in collect_sorted_rows(report("volume_indicators", raw))]
    assert rows[:4] == [(None, None, 0), (12, None, 10), (12, 0, 10), (9, 9, -20)]
    assert rows[-3:] == round_rows(
        (2_029 / 1_029, 29 / 1_028, -1), (1, 30 / 1_029, -1), (1, 1, -1)
    )


def test_resampling_starts_weeks_on_monday_and_skips_null_opens(report):
    columns = {"open": [None, None, None, 30, 40], "volume": [1, 2, None, None, 4]}
    raw = make_daily_records("A", [1, 2, NAN, 3, 4], january(28), **columns)
    assert collect_sorted_rows(
        report("resample_bars", raw).drop("ticker", "high", "low")
    ) == [
        ("month", january(1), 30, 3, 3, 3),
        ("month", date(2024, 2, 1), 40, 4, 4, 1),
        ("week", january(22), None, 1, 1, 1),
        ("week", january(29), 30, 4, 6, 3),
    ]


def test_snapshot_uses_365_day_lookback(report):
    assets = [{"ticker": "A", "full_name": name} for name in ("", "b", "C")]
    raw = make_daily_records("A", [100, 50] + [NAN] * 363 + [20])
    assert collect_sorted_rows(report("latest_snapshot", raw, ref_assets=assets)) == [
        ("A", "C", "crypto", date(2024, 12, 31), 20, None, -0.6, 50, 20, 0.6)
    ]


def test_monthly_return_requires_previous_month(report):
    closes = {date(2023, 12, 31): 10, january(5): 99, january(31): 15}
    raw = make_records_for_dates(
        "A", closes | {date(2024, 3, 1): 30, date(2024, 4, 1): 15}
    )
    assert collect_sorted_rows(report("monthly_return_grid", raw)) == [
        ("A", 2023, *[None] * 13),
        ("A", 2024, 0.5, None, None, -0.5, *[None] * 8, 0.5),
    ]


def test_trend_fit_requires_twenty_bars_and_has_intercept_at_year_start(report):
    raw = make_daily_records(
        "A", [3 * math.exp(day / 10) for day in range(10, 30)], january(11)
    )
    raw += make_daily_records("FLAT", [2] * 20) + make_daily_records(
        "SHORT", range(1, 20)
    )
    assert collect_sorted_rows(report("price_trend_fit", raw)) == [
        ("A", 2024, 20, 0.1, 3, 1),
        ("FLAT", 2024, 20, 0, 2, None),
    ]


def test_momentum_breaks_ties_by_ticker(report):
    july, august = date(2024, 7, 1), date(2024, 8, 1)
    closes = {"A": (10, 20, 10), "B": (10, 20, 40), "C": (10, 5, 5)}
    days = (january(31), july, august)
    raw = [
        row
        for ticker, prices in closes.items()
        for row in make_records_for_dates(ticker, dict(zip(days, prices)))
    ]
    raw += make_records_for_dates("LATE", {date(2024, 2, 1): 1, july: 9, august: 9})
    assert collect_sorted_rows(
        report("momentum_deciles", raw).filter("month = '2024-07-01'")
    ) == [
        (july, 1, 1, -0.5, 0),
        (july, 4, 1, 1, -0.5),
        (july, 7, 1, 1, 1),
    ]


def test_event_returns_require_bar_within_seven_days(report):
    raw = make_records_for_dates(
        "A", {january(d): c for d, c in {1: 10, 2: 20, 10: 10, 19: 30}.items()}
    )
    actions = [make_corporate_action(n, "A", "split", january(3), 2.0) for n in (1, 2)]
    actions.append(make_corporate_action(3, "A", "dividend", january(11), 1.0))
    assert collect_sorted_rows(
        report("action_event_returns", raw, corporate_actions=actions)
    ) == [
        ("split", -1, 1, 1, 1),
        ("split", 0, 1, -0.5, -0.5),
        ("split", 1, 1, 2, 2),
    ]


def test_risk_summary_requires_twenty_returns_per_year(report):
    raw = make_daily_records("A", [1, 2] * 10 + [1]) + make_daily_records(
        "B", [1, 2] * 10
    )
    stddev = 0.75 * (20 / 19) ** 0.5
    assert collect_sorted_rows(report("risk_return_summary", raw)) == round_rows(
        ("A", 2024, 20, 0.25, stddev, 0.25 / stddev, math.sqrt(0.125), -0.5, 1)
    )


def test_risk_level_thresholds_are_twice_and_half_the_median(report):
    log_returns = {"A": 0.049, "B": 0.051, "C": 0.1, "D": 0.199, "E": 0.201}
    raw = [
        row
        for ticker, r in log_returns.items()
        for row in make_daily_records(ticker, make_alternating_closes(r, 31))
    ]
    assets = [
        {"ticker": t, "risk_level": "LOW" if t == "A" else "low"} for t in "ABCDEF"
    ]
    result_df = report(
        "risk_level_check",
        raw + make_daily_records("F", make_alternating_closes(1, 30)),
        ref_assets=assets,
    )
    verdicts = [
        verdict for _, verdict in collect_sorted_rows(result_df, "ticker", "verdict")
    ]
    assert verdicts == ["calmer", "fits", "fits", "fits", "riskier"]
    assert set(collect_sorted_rows(result_df, "level_median")) == set(
        round_rows((0.1 * math.sqrt(30 / 29),))
    )


def test_dashboard_counts_positive_volumes_and_distinct_tickers(report):
    raw = make_daily_records("A", [10, 20], volume=[-1, 2]) + make_daily_records(
        "B", [10, 10], volume=[1, None]
    )
    raw += make_daily_records("C", [1]) + make_daily_records(
        "STOCK", [1], asset_class="stock"
    )
    assets = [{"ticker": ticker, "sub_asset_class": "coin"} for ticker in "AAB"]
    assert collect_sorted_rows(
        report("crypto_dashboard_daily", raw, ref_assets=assets)
    ) == [
        (january(1), "coin", 2, 1, 10, None),
        (january(1), "unknown", 1, 0, 0, None),
        (january(2), "coin", 2, 2, 40, 0.5),
    ]


def test_zero_return_is_not_counted_as_up_day(report):
    raw = make_daily_records("A", [10, 20, *[NAN] * 6, 20], volume=[5, 4, *[0] * 6, -1])
    assert collect_sorted_rows(report("weekday_profile", raw)) == [
        ("unknown", "Tuesday", 2, 0.5, 0.5, 4)
    ]


def test_market_breadth_starts_at_second_bar(report):
    assert collect_sorted_rows(
        report(
            "market_breadth",
            make_daily_records("A", [1, 2, 1]) + make_daily_records("B", [5, 5, 4]),
        )
    ) == [
        (january(2), "crypto", 1, 0, 1, 1, 1),
        (january(3), "crypto", 0, 2, 0, 0, -1),
    ]


def test_rollup_subtotals_count_distinct_tickers(report):
    february = date(2024, 2, 1)
    raw = make_daily_records("A", [2, 2], january(31), volume=[3, -1])
    raw += make_daily_records("B", [5], february, "stock", volume=[1])
    assets = [{"ticker": "B", "sector": "Tech"}] * 2
    assert collect_sorted_rows(report("turnover_rollup", raw, ref_assets=assets)) == [
        (None, None, None, 3, 2, 11),
        ("crypto", None, None, 2, 1, 6),
        ("crypto", "unknown", None, 2, 1, 6),
        ("crypto", "unknown", january(1), 1, 1, 6),
        ("crypto", "unknown", february, 1, 1, 0),
        ("stock", None, None, 1, 1, 5),
        ("stock", "Tech", None, 1, 1, 5),
        ("stock", "Tech", february, 1, 1, 5),
    ]


def test_concentration_selects_top_ten_of_twelve_tied_tickers(report):
    raw = [
        row
        for n in range(13)
        for row in make_daily_records(f"T{n:02}", [1], volume=[min(n, 1)])
    ]
    assert collect_sorted_rows(report("turnover_concentration", raw)) == round_rows(
        ("crypto", january(1), 12, "T01", 1 / 12, 10 / 12, 1 / 12)
    )


def test_sector_correlations_require_thirty_overlapping_days(report):
    raw = make_daily_records("A", make_alternating_closes(1, 31)) + make_daily_records(
        "B", make_alternating_closes(-2, 31)
    )
    raw += make_daily_records("C", make_alternating_closes(1, 30))
    assets = [{"ticker": ticker, "sector": ticker} for ticker in "ABC"]
    assert collect_sorted_rows(
        report("sector_correlations", raw, ref_assets=assets)
    ) == round_rows(("A", "B", 30, -60 / 29, -1))


def test_outliers_require_absolute_score_above_ten(report):
    closes = [
        math.exp(log_price)
        for log_price in accumulate([0, -0.101, 0.099, 0] + [0.01, -0.01] * 14)
    ]
    outliers_df = report(
        "price_outliers",
        make_daily_records("A", closes) + make_daily_records("SHORT", closes[:30]),
    )
    assert collect_sorted_rows(outliers_df, "ticker", "date", "score") == [
        ("A", january(2), -10.1)
    ]


def test_gaps_are_forward_filled_only_between_bars(report):
    assert collect_sorted_rows(
        report("fill_calendar_gaps", make_daily_records("A", [-1, NAN, NAN, 0])).drop(
            "ticker"
        )
    ) == [
        (january(1), -1, january(1), False),
        (january(2), -1, january(1), True),
        (january(3), -1, january(1), True),
        (january(4), 0, january(4), False),
    ]


def test_arrival_delay_uses_first_non_null_close(report):
    def make_record(day, ingestion_day, close=1.0, **overrides):
        return landed(
            "A", date(2026, 4, day), close, date(2026, 4, ingestion_day), **overrides
        )

    raw = [
        make_record(7, 8),
        make_record(8, 9, None),
        make_record(8, 10),
        make_record(8, 11),
        make_record(9, 9),
    ]
    raw.append(make_record(10, 12, load_kind="historical"))
    assert collect_sorted_rows(report("arrival_delays", raw)) == round_rows(
        ("crypto", 0, 1, 0, 1 / 3), ("crypto", 2, 2, 1, 1)
    )


def test_ticker_is_stale_at_four_days_old(report):
    raw = make_records_for_dates("A", {january(7): 1}) + make_records_for_dates(
        "B", {january(6): 1, january(10): 1}
    )
    ticker_classes = [("A", "crypto"), ("A", "stock"), ("B", "etf"), ("a", "etf")]
    universe = [
        {"ticker": ticker, "asset_class": asset_class}
        for ticker, asset_class in ticker_classes
    ]
    freshness_df = report(
        "ticker_freshness", raw, {"run_date": january(10)}, asset_universe=universe
    )
    assert collect_sorted_rows(
        freshness_df, "ticker", "asset_class", "age_days", "status"
    ) == [
        ("A", "stock", 3, "fresh"),
        ("B", "etf", 4, "stale"),
        ("a", "etf", None, "never"),
    ]


def test_reconciliation_flags_closes_outside_relative_tolerance(report):
    provider_bars = [
        {"ticker": "A", "date": datetime(2024, 1, d), "adj_close": 1e3}
        for d in (2, 3, 5, 6)
    ]
    raw = make_daily_records("A", [1, 1_000.9, 1_001.1, 7, NAN, 1_000, 1])
    assert collect_sorted_rows(
        report("reconcile_provider", raw, provider_bars=provider_bars).drop("ticker")
    ) == [
        (january(3), "differs", 1_001.1, 1_000),
        (january(4), "not_served", 7, None),
        (january(5), "not_landed", None, 1_000),
    ]


def test_coverage_matches_tickers_and_asset_classes_exactly(report):
    ticker_classes = [
        ("A", "crypto"),
        ("A", ""),
        ("B ", "etf"),
        ("C", "Crypto"),
        (None, "etf"),
    ]
    dimension = [
        {"ticker": ticker, "asset_class": asset_class}
        for ticker, asset_class in ticker_classes
    ]
    raw = (
        make_daily_records("A", [1, 1])
        + make_daily_records("B", [1])
        + make_daily_records("C", [1])
    )
    universe = [{"ticker": "B", "asset_class": "stock"}]
    coverage_df = report(
        "dimension_coverage", raw, ref_assets=dimension, asset_universe=universe
    )
    assert collect_sorted_rows(coverage_df) == [
        ("A", 0, 2, 2, None, False, "multiplied"),
        ("B", 1, 0, 1, "stock", True, "unmatched"),
        ("B ", 0, 1, 0, None, False, "none"),
        ("C", 0, 1, 1, None, True, "none"),
    ]


def test_short_tickers_collide_only_on_overlapping_days(report):
    raw = (
        make_daily_records("A-USD", [1, 1, 1])
        + make_daily_records("A-EUR", [NAN, 1, 1, 1])
        + make_daily_records("a", [1])
    )
    raw += (
        make_daily_records("B", [1])
        + make_daily_records("B-X", [NAN, 1])
        + make_daily_records("A-B", [1], asset_class="stock")
    )
    assert collect_sorted_rows(report("ticker_short_collisions", raw)) == [
        ("A", "A-EUR,A-USD", 2, january(2), january(3)),
        ("B", "B,B-X", 0, None, None),
    ]


def test_split_repair_rescales_only_bars_ingested_before_split(report):
    raw = make_daily_records("A", [NAN, 40, 10]) + [
        landed("A", january(1), 10.0, january(4))
    ]
    splits = [
        make_corporate_action(1, "A", "split", january(3), 9.0),
        make_corporate_action(2, "A", "split", january(3), 4.0),
    ]
    repaired_df = report("repair_split_scale", raw, corporate_actions=splits)
    assert collect_sorted_rows(
        repaired_df, "date", "split_factor", "repaired_close", "repaired_return"
    ) == [
        (january(1), 1, 10, None),
        (january(2), 4, 10, 0),
        (january(3), 1, 10, 0),
    ]


def test_stitched_history_prefers_most_recent_ticker_per_day(report):
    raw = (
        make_daily_records("A", [1, 9])
        + make_daily_records("B", [NAN, 2, 9])
        + make_daily_records("C", [NAN, NAN, 3])
    )
    raw += make_daily_records("X", [5])
    rename_pairs = enumerate(["AZ", "AB", "BC", "XY", "YX"])
    renames = [
        make_corporate_action(n, old, "rename", january(9), new_ticker=new)
        for n, (old, new) in rename_pairs
    ]
    assert collect_sorted_rows(
        report("stitch_renamed_history", raw, corporate_actions=renames)
    ) == [
        ("C", january(1), "A", 1, None),
        ("C", january(2), "B", 2, 1),
        ("C", january(3), "C", 3, 0.5),
        ("X", january(1), "X", 5, None),
    ]


def test_dimension_edit_is_effective_from_edit_date(report):
    edits = [edit(9, "A", 2, "high"), edit(8, "A", 2, "medium"), edit(1, "A", 4)]
    base_assets = [{"ticker": "A", "risk_level": "low"}]
    raw = make_daily_records("A", [1] * 4) + make_daily_records("B", [1])
    enriched_df = report(
        "prices_with_dated_dimension",
        raw,
        ref_assets=base_assets,
        ref_asset_edits=edits,
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(
            enriched_df, "ticker", "date", "risk_level", "origin"
        )
    ] == [
        ("low", "base"),
        *[("high", "edit")] * 2,
        (None, "deleted"),
        (None, "none"),
    ]


def test_scd2_history_adds_version_only_on_change(spark, warehouse):
    edits = [edit(1, "A", 1, "low"), edit(2, "A", 2, "high"), edit(3, "A", 2, "low")]
    edits += [edit(4, "A", 3), edit(5, "A", 4, "low")]
    history = warehouse.table("history")
    write_history(make_df(spark, INPUT_TABLES["ref_asset_edits"], edits), history)
    assert collect_sorted_rows(
        history.read(), "valid_from", "valid_to", "is_current"
    ) == [
        (edits[0]["edited_at"], edits[3]["edited_at"], False),
        (edits[4]["edited_at"], None, True),
    ]


def test_var_backtest_applies_kupiec_bounds_and_flags_short_series(spark):
    """Two to nine breaches in 100 days are consistent with a 5% rate at 5% significance."""
    breach_flags = [
        (f"B{n:02}", day < n) for n in (1, 2, 9, 10) for day in range(100)
    ] + [("S", True)] * 99
    estimates_df = spark.createDataFrame(breach_flags, "ticker string, breach boolean")
    backtest_df = value_at_risk_backtest(
        estimates_df, spark.createDataFrame([("NEW",)], "ticker string")
    )
    verdicts = [
        verdict for _, verdict in collect_sorted_rows(backtest_df, "ticker", "verdict")
    ]
    assert verdicts == ["too_high", "fits", "fits", "too_low", "too_short", "too_short"]


def test_range_volatility_is_null_for_months_with_under_ten_valid_bars(report):
    def make_bars(ticker, lows):
        return make_daily_records(
            ticker, [1] * 10, open=[1] * 10, high=[math.e] * 10, low=lows
        )

    volatility_df = report(
        "range_volatility", make_bars("A", [1] * 10) + make_bars("B", [1] * 9 + [2])
    )
    assert collect_sorted_rows(volatility_df.drop("month")) == round_rows(
        ("A", 10, 0, 1 / math.sqrt(4 * math.log(2)), math.sqrt(0.5)),
        ("B", 9, None, None, None),
    )


def test_liquidity_counts_days_without_trades(report):
    raw = make_daily_records("A", [1, 2, 2, 4], volume=[0, 500_000, 1_000_000, None])
    assert collect_sorted_rows(report("liquidity_profile", raw)) == round_rows(
        ("A", january(1), 4, 750_000, math.log(2) / 2, 0.5, 1 / 3)
    )


def test_split_after_report_date_does_not_change_dividend_yield(report):
    """The close was 100 and the dividend 1 before a 10-for-1 split; the load is split-adjusted."""
    raw = [landed("A", january(10), 10.0, date(2024, 3, 1))]
    actions = [
        make_corporate_action(1, "A", "dividend", date(2023, 1, 10), 50.0),
        make_corporate_action(2, "A", "dividend", date(2023, 1, 11), 1.0),
        make_corporate_action(3, "A", "dividend", january(11), 50.0),
        make_corporate_action(4, "A", "split", date(2024, 2, 1), 10.0),
    ]
    yields_df = report(
        "dividend_yields", raw, {"report_date": january(10)}, corporate_actions=actions
    )
    assert collect_sorted_rows(yields_df) == [("A", january(10), 10, 1, 0.1, 0.01)]


def test_scale_break_requires_three_bars_and_minimum_ratio(report):
    raw = [landed("SPLIT", january(day), 20.0, january(4)) for day in (1, 2, 3)]
    raw += make_daily_records("SPLIT", [10] * 3, january(4)) + make_daily_records(
        "EDGE", [10] * 3 + [18] * 3
    )
    raw += make_daily_records("TICK", [10] * 3 + [99, 99, 10]) + make_daily_records(
        "SMALL", [10] * 3 + [17.9] * 3
    )
    splits = [make_corporate_action(1, "SPLIT", "split", january(4), 2.0)]
    breaks_df = report("price_scale_breaks", raw, corporate_actions=splits)
    assert collect_sorted_rows(
        breaks_df, "ticker", "date", "split_ratio", "explained"
    ) == [
        ("EDGE", january(4), 1, False),
        ("SPLIT", january(4), 2, True),
    ]


def make_live_bar(bar_id, ticker, hour, close, delay=timedelta(0)):
    bar_time = datetime(2024, 1, 1, hour)
    bar = {"bar_id": bar_id, "ticker": ticker, "source": "feed_a", "close": close}
    return bar | {"bar_time": bar_time, "received_at": bar_time + delay}


def test_live_bar_is_late_when_delay_exceeds_one_hour(report):
    hour = timedelta(hours=1)
    feed = [make_live_bar(1, "A", 1, 1.0, hour)] * 2 + [
        make_live_bar(2, "A", 1, 2.0, 9 * hour)
    ]
    feed.append(make_live_bar(3, "B", 1, None, hour + timedelta(seconds=2)))
    assert collect_sorted_rows(report("live_feed_health", [], intraday_bars=feed)) == [
        ("feed_a", january(1), 2, 2, 1, 1, 1, 1, 3_601, 3_602)
    ]


def test_live_close_check_uses_one_percent_tolerance(report):
    last_prices = {"A": 100.9, "B": 98.9, "C": 100.0}
    feed = [
        make_live_bar(n, ticker, 9, close)
        for n, (ticker, close) in enumerate(last_prices.items())
    ]
    feed.append(make_live_bar(9, "A", 8, 50.0, timedelta(hours=5)))
    raw = make_daily_records("A", [100]) + make_daily_records("B", [100])
    result_df = report("live_close_check", raw, intraday_bars=feed)
    assert collect_sorted_rows(result_df, "ticker", "difference", "status") == [
        ("A", 0.009, "agrees"),
        ("B", -0.011, "differs"),
        ("C", None, "not_landed"),
    ]
