"""Test that streaming output matches batch output regardless of file arrival order or restarts."""

import os
from dataclasses import dataclass
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from quotemill.equivalent_sql import equivalent_sql
from quotemill.operators import intraday
from quotemill.operators.indicators import build_facts
from quotemill.operators.marts import build_class_mart
from quotemill.plans.daily import MarketTables
from quotemill.plans.facts import rebuild_facts
from quotemill.plans.merge import MergedFacts
from quotemill.plans.queries import asset_prices, crypto_prices
from quotemill.plans.upkeep import compact_landing
from quotemill.schemas import INPUT_TABLES, INTRADAY_BARS, RAW_PRICES, REF_ASSETS
from quotemill.sources.datasets import read_table, stream_files
from quotemill.sources.landing import Landing
from quotemill.streaming import boards, by_hour, queries, records
from quotemill.streaming.refresh import refresh_on_arrival
from quotemill.streaming.sinks import StreamRun
from tests.builders import (
    make_df,
    january,
    landed,
    make_raw_df,
    collect_sorted_rows,
    write_parquet,
)
from tests.comparison import assert_same_rows, run_sql
from tests.probes import list_parquet_files

NUM_DELIVERIES = 3


@dataclass(frozen=True)
class InterruptedRun(StreamRun):
    """A run that fails after writing a micro-batch but before committing it to the checkpoint."""

    def process(self, stream, handler):
        def handle_and_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise InterruptedError("made to stop")

        super().process(stream, handle_and_fail)


def run_with_restart(job, checkpoint_dir):
    with pytest.raises(StreamingQueryException, match="made to stop"):
        job(InterruptedRun(checkpoint_dir))
    job(StreamRun(checkpoint_dir))


@pytest.fixture
def deliver_shuffled(spark, odd_dir, tmp_path):
    """Randomly split a table into files and run a job after each, restarting it on the second.

    Each file has an older mtime than the previous one, as can happen with copied files.
    """

    def deliver(table_name, job):
        arrow_table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        input_dir = tmp_path / "arrivals"
        part_ids = np.random.default_rng(1).integers(
            NUM_DELIVERIES, size=arrow_table.num_rows
        )
        checkpoint_dir = str(tmp_path / "checkpoint")
        input_dir.mkdir()

        def run_job(run):
            job(stream_files(spark, str(input_dir), INPUT_TABLES[table_name]), run)

        for part_id in range(NUM_DELIVERIES):
            path = input_dir / f"{part_id}.parquet"
            pq.write_table(arrow_table.filter(part_ids == part_id), path)
            os.utime(path, (0, 1.7e9 - part_id * 1e7))
            if part_id == 1:
                run_with_restart(run_job, checkpoint_dir)
            else:
                run_job(StreamRun(checkpoint_dir))

    return deliver


def assert_matches_query(df, data_dir, query):
    expected = run_sql(data_dir, equivalent_sql(query))
    assert_same_rows(df.select(*expected.column_names).toArrow(), expected)


def read_whole(table):
    return table.read()


@pytest.mark.parametrize(
    "maintain, read, query",
    [
        (by_hour.maintain_daily_bars, read_whole, queries.stream_daily_bars),
        (by_hour.maintain_sliding_volume, read_whole, queries.stream_sliding_volume),
        (
            by_hour.maintain_sessions,
            by_hour.read_sessions,
            queries.stream_feed_sessions,
        ),
        (
            by_hour.maintain_comparison,
            by_hour.read_divergences,
            queries.stream_source_divergence,
        ),
        (boards.maintain_latest_prices, read_whole, queries.stream_latest_prices),
    ],
)
def test_live_feed_tables_match_batch_sql(
    deliver_shuffled, odd_dir, warehouse, maintain, read, query
):
    table = warehouse.table("kept")
    deliver_shuffled("intraday_bars", lambda feed, run: maintain(feed, table, run))
    assert_matches_query(read(table), odd_dir, query)


def test_latest_indicators_match_batch_sql(
    spark, deliver_shuffled, odd_dir, warehouse, tmp_path
):
    table = warehouse.table("board")
    maintain = boards.maintain_latest_indicators
    landing = Landing(spark, str(tmp_path / "arrivals"))
    deliver_shuffled("raw_prices", lambda _, run: maintain(landing, table, run))
    assert_matches_query(table.read(), odd_dir, queries.stream_latest_indicators)
    assert table.read().agg(F.max(size("recent_bars"))).first()[0] == 31


def test_latest_indicators_include_archive_and_drop_superseded_close(
    spark, warehouse, tmp_path
):
    history = [landed("A", january(day), 30.0) for day in range(1, 30)]
    archive_path = write_parquet(tmp_path / "archive.parquet", RAW_PRICES, history)
    landing = Landing(spark, str(tmp_path / "landing"), archive_path)
    table = warehouse.table("board")
    for close, expected_ma in ((1_020.0, 63), (15.0, 29.5)):
        landing.write(make_raw_df(spark, [landed("A", january(30), close)]))
        boards.maintain_latest_indicators(
            landing, table, StreamRun(str(tmp_path / "checkpoint"))
        )
        assert collect_sorted_rows(table.read(), "close", "ma_30") == [
            (close, expected_ma)
        ]


def test_intraday_bars_are_written_exactly_once(
    spark, deliver_shuffled, odd_dir, tmp_path
):
    sink = records.intraday_folder(spark, str(tmp_path / "landed"))
    deliver_shuffled(
        "intraday_bars", lambda feed, run: records.land_intraday(feed, sink, run)
    )
    assert_matches_query(sink.read(), odd_dir, queries.stream_land_intraday)
    assert (tmp_path / "landed/outcome=accepted/date=2026-05-01").is_dir()
    assert (tmp_path / "landed/outcome=quarantined").is_dir()


def test_alerts_are_raised_exactly_once(
    spark, deliver_shuffled, odd_dir, warehouse, tmp_path
):
    alerts = records.alert_folder(spark, str(tmp_path / "alerts"))
    landing = Landing(spark, f"{odd_dir}/raw_prices.parquet")
    baselines = warehouse.table("closes")

    def job(feed, run):
        records.raise_price_alerts(feed, landing, baselines, alerts, run)

    deliver_shuffled("intraday_bars", job)
    assert_matches_query(alerts.read(), odd_dir, queries.stream_price_alerts)
    assert baselines.read().select("loads").distinct().count() == 1


def make_live_bar(bar_id, offset_minutes, close, ticker="A"):
    bar_time = datetime(2024, 1, 3) + timedelta(minutes=offset_minutes)
    bar = {
        "bar_id": bar_id,
        "ticker": ticker,
        "source": "feed_a",
        "close": close,
        "volume": 1.0,
    }
    return bar | {"bar_time": bar_time, "received_at": bar_time}


@pytest.fixture
def send(spark, tmp_path):
    """Write live bars to a new file in the feed directory and return a stream over the directory."""
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()

    def send_bars(*bars):
        write_parquet(
            feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet", INTRADAY_BARS, bars
        )
        return stream_files(spark, str(feed_dir), INTRADAY_BARS)

    return send_bars


def test_alerts_use_close_ingested_between_live_bars(
    spark, send, landing, warehouse, tmp_path
):
    alerts = records.alert_folder(spark, str(tmp_path / "alerts"))
    checkpoint_dir = str(tmp_path / "c")

    def job(feed, run):
        records.raise_price_alerts(
            feed, landing, warehouse.table("closes"), alerts, run
        )

    landing.write(make_raw_df(spark, [landed("A", january(1), 100.0)]))
    with pytest.raises(StreamingQueryException, match="made to stop"):
        job(send(make_live_bar(1, 0, 101.0)), InterruptedRun(checkpoint_dir))
    landing.write(make_raw_df(spark, [landed("A", january(2), 120.0)]))
    job(
        send(make_live_bar(2, 180, 120.0), make_live_bar(3, 195, 100.0)),
        StreamRun(checkpoint_dir),
    )
    assert collect_sorted_rows(alerts.read(), "bar_id", "reference_close") == [(3, 120)]


def list_data_files(table):
    return list_parquet_files(table.current_folder())


def test_trigger_reads_one_hour_and_late_bar_rewrites_one_bucket(
    send, warehouse, tmp_path
):
    table = warehouse.table("daily")
    run = StreamRun(str(tmp_path / "checkpoint"))
    row_counts = []

    def count_and_aggregate(versions_df):
        row_counts.append(versions_df.count())
        return intraday.aggregate_hourly_bars(versions_df)

    for n in range(20):
        feed = send(
            *(make_live_bar(10 * n + k, 15 * n, 1.0, f"T{k}") for k in range(10))
        )
    throttled_feed = stream_files(
        table.spark, f"{tmp_path}/feed", INTRADAY_BARS, maxBytesPerTrigger="1"
    )
    by_hour.maintain_hourly_table(
        throttled_feed,
        warehouse.table("hourly"),
        StreamRun(f"{tmp_path}/c"),
        count_and_aggregate,
    )
    assert len(row_counts) == 20 and max(row_counts) == 40

    by_hour.maintain_daily_bars(feed, table, run)
    files_before = list_data_files(table) | list_parquet_files(
        f"{table.location}_hours"
    )
    by_hour.maintain_daily_bars(send(make_live_bar(999, 20, 7.0, "T3")), table, run)
    rewritten_files = (
        files_before
        - list_data_files(table)
        - list_parquet_files(f"{table.location}_hours")
    )
    assert len(rewritten_files) == 2 and len(files_before) > 6
    assert collect_sorted_rows(
        table.read().filter("bars > 20"), "ticker", "volume"
    ) == [("T3", 21)]


def test_daily_bars_handle_feed_without_valid_bars(send, warehouse, tmp_path):
    table = warehouse.table("daily")
    run = StreamRun(str(tmp_path / "checkpoint"))
    by_hour.maintain_daily_bars(
        send(make_live_bar(1, 0, 1.0) | {"bar_time": None}), table, run
    )
    assert table.read().isEmpty()
    by_hour.maintain_daily_bars(send(make_live_bar(2, 0, 5.0)), table, run)
    assert collect_sorted_rows(table.read(), "close", "bars") == [(5, 1)]


def test_refresh_on_arrival_preserves_archived_history(
    spark, landing, warehouse, tmp_path
):
    days = [january(1) - timedelta(3 * n) for n in range(100)]
    landing.write(
        make_raw_df(spark, [landed("A", day, 5.0, january(2)) for day in days])
    )
    tables = MarketTables.within(warehouse)
    run = StreamRun(str(tmp_path / "checkpoint"))
    tables.dimension.replace(make_df(spark, REF_ASSETS, []))
    rebuild_facts(landing, tables.facts)
    new_landing = Landing(
        spark, str(tmp_path / "fresh"), compact_landing(landing, str(tmp_path))
    )
    new_landing.write(make_raw_df(spark, [landed("A", january(2), 6.0)]))
    refresh_on_arrival(new_landing, tables, run)
    assert tables.facts.read().count() == 101

    files_before = list_data_files(tables.mart)
    new_landing.write(make_raw_df(spark, [landed("A", january(3), 7.0)]))
    refresh_on_arrival(new_landing, tables, run)
    assert {
        path.parent.name for path in files_before - list_data_files(tables.mart)
    } == {"period=20241"}
    expected_facts_df = build_facts(new_landing.read())
    assert collect_sorted_rows(tables.facts.read()) == collect_sorted_rows(
        expected_facts_df
    )
    expected_mart_df = build_class_mart(
        expected_facts_df, tables.dimension.read(), "crypto"
    )
    assert collect_sorted_rows(
        tables.mart.read(), *expected_mart_df.columns
    ) == collect_sorted_rows(expected_mart_df)


def test_running_watcher_detects_overwritten_and_deleted_files(
    landing, warehouse, tmp_path
):
    def write_ticker_file(ticker, close):
        rows = [landed(ticker, january(1), close)]
        return write_parquet(f"{landing.folder}/{ticker}.parquet", RAW_PRICES, rows)

    def handle_arrivals(arrived):
        merger.merge_new_loads(arrived=arrived)
        if arrived is not None:
            snapshots.append(collect_sorted_rows(merger.read(), "ticker", "close"))
            write_ticker_file("A", 3.0)
            os.remove(path_to_delete)
        elif snapshots:
            raise InterruptedError("made to stop")

    os.mkdir(landing.folder)
    merger = MergedFacts(landing, MarketTables.within(warehouse).facts)
    snapshots = []
    write_ticker_file("A", 1.0)
    path_to_delete = write_ticker_file("B", 2.0)
    with pytest.raises(InterruptedError):
        StreamRun(str(tmp_path / "checkpoint"), "1 second", 1).follow(
            landing, handle_arrivals
        )
    assert snapshots == [[("A", 1), ("B", 2)]] and not landing.spark.streams.active
    assert collect_sorted_rows(merger.read(), "ticker", "close") == [("A", 3)]
