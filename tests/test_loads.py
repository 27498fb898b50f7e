"""Tests for loads and the daily run: ingested rows, load reports and rerun behavior."""

import logging
import os
from datetime import datetime

import pytest

from quotemill.operators import ingest
from quotemill.operators.bars import clean_prices
from quotemill.plans import loads
from quotemill.plans.daily import MarketTables, run_daily
from quotemill.schemas import (
    ASSET_UNIVERSE,
    DIMENSION_COLUMNS,
    PROVIDER_BARS,
    VALUE_COLUMNS,
)
from quotemill.sources.landing import Batch, Landing
from quotemill.sources.provider import Provider
from tests.builders import (
    NAN,
    make_df,
    january,
    landed,
    make_raw_df,
    collect_sorted_rows,
    write_parquet,
)

UNIVERSE = {"AAA-USD": "crypto", "DDD.DE": "etf", "EEE": "stock", "FFF": "stock"}


def make_provider_bar(ticker, day, close=10.0):
    return {
        "ticker": ticker,
        "date": datetime(2024, 1, day),
        "close": close,
        "adj_close": close,
    }


@pytest.fixture
def deliver(spark, tmp_path_factory):
    def make_provider(bars, tickers=None):
        delivery_dir = tmp_path_factory.mktemp("delivery")
        universe_records = [
            {"ticker": ticker, "asset_class": asset_class}
            for ticker, asset_class in UNIVERSE.items()
        ]
        return Provider(
            spark,
            write_parquet(delivery_dir / "bars.parquet", PROVIDER_BARS, bars),
            write_parquet(
                delivery_dir / "universe.parquet", ASSET_UNIVERSE, universe_records
            ),
            tickers=tickers,
        )

    return make_provider


PARTIAL_DELIVERY = [
    make_provider_bar("AAA-USD", 5),
    make_provider_bar("AAA-USD", 6),
    make_provider_bar("DDD.DE", 5),
    make_provider_bar("DDD.DE", 6, None),
    make_provider_bar("EEE", 5, NAN),
    make_provider_bar("GGG", 5),
]


def test_partial_batch_is_loaded_and_skipped_tickers_are_reported(deliver, landing):
    report = loads.daily_load(deliver(PARTIAL_DELIVERY), landing, january(7))
    assert report.rows_by_class == {"crypto": 2, "etf": 2}
    assert report.rows == landing.read().count() == 4
    assert collect_sorted_rows(report.skipped, "ticker", "reason") == [
        ("EEE", "empty"),
        ("FFF", "absent"),
        ("GGG", "unclassified"),
    ]
    assert os.path.isdir(report.locations[Batch(january(7), "incremental")])


def test_empty_batch_fails_before_any_write(deliver, landing):
    with pytest.raises(loads.EmptyBatchError):
        loads.backfill(
            deliver(PARTIAL_DELIVERY, ["EEE", "FFF", "GGG"]), landing, january(7)
        )
    assert landing.read().isEmpty()
    assert "landed" not in {entry.outcome for entry in landing.read_journal().collect()}


def test_unknown_requested_ticker_is_reported_as_absent(deliver, landing):
    report = loads.backfill(
        deliver(PARTIAL_DELIVERY, ["DDD.DE", "TYPO"]), landing, january(7)
    )
    assert collect_sorted_rows(report.skipped, "ticker", "reason") == [
        ("TYPO", "absent")
    ]
    assert report.rows_by_class == {"etf": 2}


def test_loads_handle_overlap_late_bars_reruns_and_missed_runs(deliver, landing):
    complete_provider = deliver(
        [make_provider_bar("AAA-USD", day) for day in range(1, 15)]
    )
    incomplete_provider = deliver(
        [make_provider_bar("AAA-USD", day) for day in range(1, 15) if day != 5]
    )
    steps = [
        (loads.backfill, incomplete_provider, 5, 4, 4),
        (loads.daily_load, incomplete_provider, 7, 6, 5),
        (loads.daily_load, complete_provider, 8, 9, 7),
        (loads.daily_load, complete_provider, 8, 9, 7),
        (loads.daily_load, complete_provider, 12, 12, 10),
        (loads.backfill, complete_provider, 12, 23, 11),
    ]
    for load_fn, provider, run_day, raw_count, clean_count in steps:
        load_fn(provider, landing, january(run_day))
        assert (landing.read().count(), clean_prices(landing.read()).count()) == (
            raw_count,
            clean_count,
        )


def test_catch_up_loads_only_missing_batches(deliver, landing, caplog):
    provider = deliver([make_provider_bar("AAA-USD", day) for day in (1, 2, 9)])
    loads.daily_load(provider, landing, january(3))
    with caplog.at_level(logging.WARNING):
        batches = loads.catch_up(provider, landing, january(2), january(6))
    assert [batch.ingestion_date.day for batch in batches] == [2, 4, 5]
    assert "no data for the missed load of 2024-01-06" in caplog.text
    assert loads.catch_up(provider, landing, january(2), january(6)) == []
    assert landing.read().count() == 6


def test_new_batch_overrides_matching_archived_batch(spark, landing):
    landing.write(
        make_raw_df(spark, [landed("A", january(1), 1), landed("A", january(2), 2)])
    )
    new_landing = Landing.scratch(spark, archive=landing.folder)
    new_landing.write(make_raw_df(spark, [landed("A", january(2), 3)]))
    assert collect_sorted_rows(new_landing.read(), "close") == [(1,), (3,)]
    assert collect_sorted_rows(landing.read(), "close") == [(1,), (2,)]


def test_prices_are_scaled_to_adjusted_close(spark):
    bar = {"Open": 10, "High": 12, "Low": 8, "Close": 10, "Adj Close": 5, "Volume": 100}
    schema = ", ".join(["Date string", *(f"`{name}` int" for name in bar)])
    source_df = make_df(
        spark, schema, [bar | {"Date": "2024-01-02 23:59:59"}, bar | {"Date": "x"}]
    )
    adjusted_df = ingest.prepare_adjusted_bars(source_df, january(1), january(3))
    assert collect_sorted_rows(adjusted_df, "date", *VALUE_COLUMNS) == [
        (january(2), 5, 6, 4, 5, 100)
    ]


def test_csv_and_json_sources_load_same_rows_as_parquet(spark, deliver, tmp_path):
    parquet_provider = deliver(PARTIAL_DELIVERY)
    batches = []
    for file_format in ("parquet", "csv", "json"):
        paths = [
            str(tmp_path / f"{name}.{file_format}") for name in ("bars", "universe")
        ]
        for df, path in zip(
            (parquet_provider.bars(), parquet_provider.universe()), paths
        ):
            df.write.save(path, file_format, header=True)
        landing = Landing.scratch(spark)
        loads.backfill(Provider(spark, *paths, file_format), landing, january(7))
        batches.append(collect_sorted_rows(landing.read()))
    assert batches[0] == batches[1] == batches[2]


def test_failed_stage_stops_run_and_rerun_creates_no_duplicates(
    deliver, landing, warehouse, tmp_path
):
    provider = deliver(PARTIAL_DELIVERY)
    tables = MarketTables.within(warehouse)
    csv_path = tmp_path / "assets.csv"
    header = ",".join(DIMENSION_COLUMNS)

    csv_path.write_text(f"{header}\nAAA-USD,too,short\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        run_daily(provider, str(csv_path), landing, tables, january(7))
    assert tables.facts.exists() and not tables.mart.exists()

    csv_path.write_text(f"{header}\nAAA-USD,,,,altcoin,,\n")
    run_daily(provider, str(csv_path), landing, tables, january(7))
    assert landing.read().count() == 4
    assert collect_sorted_rows(
        tables.mart.read(), "date", "ticker_short", "sub_asset_class"
    ) == [
        (january(5), "AAA", "altcoin"),
        (january(6), "AAA", "altcoin"),
    ]
