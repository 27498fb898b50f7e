"""Data quality checks detect deliberately injected errors."""

from datetime import date, datetime, timedelta

import pytest

from quotemill.operators.indicators import build_facts
from quotemill.operators.marts import build_class_mart
from quotemill.plans.daily import MarketTables
from quotemill.plans.reports import FailedCheckError, verify_tables
from quotemill.quality import adjustments, loads, series
from quotemill.quality.published import check_tables
from quotemill.schemas import (
    CORPORATE_ACTIONS,
    MARKET_HOLIDAYS,
    PROVIDER_BARS,
    REF_ASSETS,
)
from tests.builders import (
    NAN,
    make_bars_df,
    make_df,
    january,
    landed,
    make_raw_df,
    collect_sorted_rows,
)
from tests.probes import get_final_plan


def test_weekends_and_holidays_are_gaps_only_for_open_markets(spark):
    friday_to_tuesday_closes = [1, NAN, NAN, NAN, 1]
    asset_classes = {"A-USD": "crypto", "A.DE": "etf", "A": "stock"}
    bars_df = make_bars_df(
        spark,
        dict.fromkeys(asset_classes, friday_to_tuesday_closes),
        start=january(5),
        asset_class={
            ticker: [asset_class] * 5 for ticker, asset_class in asset_classes.items()
        },
    )
    holidays_df = make_df(
        spark, MARKET_HOLIDAYS, [{"holiday_date": january(8), "market": "DE"}]
    )
    assert collect_sorted_rows(series.calendar_gaps(bars_df, holidays_df)) == [
        ("A", january(8), january(8), 1),
        ("A-USD", january(6), january(8), 3),
    ]


def test_stale_price_run_spans_missing_days(spark):
    bars_df = make_bars_df(spark, {"A": [1, 1, NAN, 1, 2, 2, 0, 0, 0]})
    assert collect_sorted_rows(series.find_stale_price_runs(bars_df, min_bars=3)) == [
        ("A", january(1), january(4), 3, 1, False),
        ("A", january(7), january(9), 3, 0, True),
    ]


def test_load_with_missing_close_is_not_a_revision(spark):
    closes = [10.0, 10.0, NAN, 11.0]
    records = [
        landed("A", january(1), close, january(2 + n)) for n, close in enumerate(closes)
    ]
    assert collect_sorted_rows(
        loads.find_price_revisions(make_raw_df(spark, records))
    ) == [("A", january(1), january(5), january(3), 10, 11, 0.1)]


def test_batch_audit_reports_zero_total_for_empty_input(spark):
    audit_df = loads.batch_audit(make_raw_df(spark, []))
    assert collect_sorted_rows(audit_df, "load_kind", "row_count", "tickers") == [
        (None, 0, 0)
    ]


def test_reconciles_adjustments_with_corporate_actions(spark):
    ratios = {
        "SPLIT": 0.5,
        "PAID": 0.9,
        "SILENT": 0.5,
        "IGNORED": 1.0,
        "WRONG": 0.25,
        "CALM": 1.0,
    }
    friday = datetime(2024, 1, 5)
    monday = datetime(2024, 1, 8)
    provider_records = [
        {"ticker": ticker, "date": day, "close": 10.0, "adj_close": 10.0 * ratio}
        for ticker, ratio_before in ratios.items()
        for day, ratio in [
            (friday, ratio_before),
            (monday - timedelta(1), NAN),
            (monday, 1.0),
        ]
    ]
    announced_actions = [
        ("SPLIT", "split", 3.0),
        ("SPLIT", "split", 2.0),
        ("PAID", "dividend", 1.0),
        ("IGNORED", "split", 2.0),
        ("WRONG", "split", 2.0),
    ]
    action_records = [
        {
            "action_id": action_id,
            "ticker": ticker,
            "action_type": action_type,
            "amount": amount,
        }
        | {"ex_date": january(6)}
        for action_id, (ticker, action_type, amount) in enumerate(announced_actions)
    ]
    result_df = adjustments.check_adjustments(
        make_df(spark, PROVIDER_BARS, provider_records),
        make_df(spark, CORPORATE_ACTIONS, action_records),
        before=date(2024, 2, 1),
    )
    assert collect_sorted_rows(result_df, "ticker", "date", "status") == [
        ("IGNORED", january(8), "not_applied"),
        ("PAID", january(8), "agrees"),
        ("SILENT", january(8), "no_notice"),
        ("SPLIT", january(8), "agrees"),
        ("WRONG", january(8), "differs"),
    ]


@pytest.fixture
def published(spark):
    """Return the facts, dimension and mart that the jobs would build from dirty input."""
    records = [
        landed("A", january(1), 1.0),
        landed("A", None, 0.0, january(2)),
        landed("B", january(1), 1.0),
    ]
    facts_df = build_facts(make_raw_df(spark, records))
    dimension_df = make_df(spark, REF_ASSETS, [{"ticker": "A"}, {"ticker": "A"}, {}])
    return facts_df, dimension_df, build_class_mart(facts_df, dimension_df, "crypto")


def test_dirty_input_produces_only_warnings(published):
    failed_checks_df = check_tables(*published).filter("failures > 0")
    assert collect_sorted_rows(
        failed_checks_df, "severity", "check_name", "failures"
    ) == [
        ("warning", "has_date", 1),
        ("warning", "has_ticker", 1),
        ("warning", "positive_close", 1),
        ("warning", "ticker_in_dimension", 1),
        ("warning", "unique_ticker", 1),
    ]


def test_duplicate_facts_and_stale_mart_are_errors(published, warehouse):
    tables = MarketTables.within(warehouse)
    for table, df in zip(tables, published):
        table.replace(df)
    verify_tables(tables)

    tables.facts.replace(published[0].union(published[0].filter("date IS NULL")))
    with pytest.raises(FailedCheckError, match="unique_bar, row_count"):
        verify_tables(tables)


def test_duplicate_dates_are_counted_exactly_without_count_distinct(spark, published):
    facts_df, dimension_df, mart_df = published
    days = [date(1970, 1, 1) + timedelta(offset) for offset in range(-130, 130)]
    duplicate_days = [days[0], days[129], days[130], days[193], None, None, None]
    records = [
        {"ticker": ticker, "date": day}
        for ticker in ("A", None)
        for day in days + duplicate_days
    ]
    checks_df = check_tables(
        make_df(spark, facts_df.schema.toDDL(), records), dimension_df, mart_df
    )
    assert "count(distinct" not in get_final_plan(checks_df)
    assert collect_sorted_rows(
        checks_df.filter("check_name = 'unique_bar'"), "failures"
    ) == [(12,)]
