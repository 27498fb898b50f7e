"""Incremental merges produce the same fact table as a full rebuild."""

import logging
import os
import random
import shutil
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from quotemill.operators.indicators import build_facts
from quotemill.operators.joins import filter_by_keys
from quotemill.plans.daily import MarketTables
from quotemill.plans.fact_table import FactTable
from quotemill.plans.facts import rebuild_facts
from quotemill.plans.ledger import Intake
from quotemill.plans.merge import MergedFacts
from quotemill.plans.queries import upsert_asset_prices
from quotemill.schemas import FACT_COLUMNS, RAW_PRICES, REF_ASSETS
from quotemill.sources.landing import Batch, Landing
from quotemill.sources.raw_folder import UNKNOWN_DAY, RawFolder
from quotemill.streaming.refresh import refresh_on_arrival
from quotemill.streaming.sinks import StreamRun
from tests.builders import (
    make_df,
    landed,
    make_raw_df,
    collect_sorted_rows,
    write_parquet,
)
from tests.probes import list_parquet_files, get_final_plan, reset_mtimes, unreadable

FIRST_LOAD_DATE = date(2025, 1, 1)


def load_date(day_offset):
    return FIRST_LOAD_DATE + timedelta(day_offset)


def history(ticker, step_days):
    days = [FIRST_LOAD_DATE - timedelta(offset) for offset in range(1, 700, step_days)]
    return [
        landed(ticker, day, 50 + day.toordinal() % 13, FIRST_LOAD_DATE) for day in days
    ]


@pytest.fixture
def merged(spark, landing, warehouse):
    """Return a merger with two years of facts. THIN's 30-bar lookback spans several quarters."""
    landing.write(make_raw_df(spark, history("DENSE", 1) + history("THIN", 11)))
    merger = MergedFacts(landing, FactTable(warehouse, "facts"), buckets=2)
    assert merger.merge_new_loads() == [FIRST_LOAD_DATE]
    return merger


def write_to_landing(merger, *records):
    merger.landing.write(make_raw_df(merger.landing.spark, records))


def assert_matches_full_rebuild(merger):
    assert collect_sorted_rows(merger.read()) == collect_sorted_rows(
        build_facts(merger.landing.read())
    )


def test_merges_new_late_revised_and_null_date_bars(merged):
    write_to_landing(
        merged,
        landed("THIN", FIRST_LOAD_DATE, 70),
        landed("DENSE", date(2024, 3, 25), 5, load_date(1)),
        landed("FRESH", FIRST_LOAD_DATE, 1),
        landed("DENSE", None, 9, load_date(2)),
        landed("THIN", date(2023, 6, 1), 0, load_date(2)),
        landed("DENSE", date(2024, 3, 26), None, load_date(3)),
    )
    assert merged.merge_new_loads() == [load_date(1), load_date(2), load_date(3)]
    assert_matches_full_rebuild(merged)
    assert merged.merge_new_loads() == []


def test_older_load_does_not_overwrite_newer_load(merged):
    write_to_landing(merged, landed("DENSE", FIRST_LOAD_DATE, 2, load_date(2)))
    merged.merge_new_loads()
    write_to_landing(
        merged,
        landed("DENSE", FIRST_LOAD_DATE, 9, load_date(1)),
        landed("THIN", FIRST_LOAD_DATE, 9),
    )
    merged.merge_new_loads()
    assert_matches_full_rebuild(merged)


def list_stored_files(merger):
    folder = Path(merger.table.stored.current_folder().removeprefix("file:"))
    return set(folder.glob("period=*/*.parquet"))


def test_single_ticker_backfill_does_not_rewrite_stored_files(merged):
    files_before = list_stored_files(merged)
    revised_records = [
        row | {"close": 1.0, "ingestion_date": load_date(1)}
        for row in history("THIN", 11)
    ]
    write_to_landing(merged, *revised_records)
    merged.merge_new_loads()
    assert files_before and list_stored_files(merged) == files_before
    assert merged.table.changes().count() == len(revised_records)
    assert_matches_full_rebuild(merged)


def test_daily_load_reads_only_latest_quarter_partition(merged):
    older_files = [
        path for path in list_stored_files(merged) if "period=20244" not in str(path)
    ]
    with unreadable([*older_files, *list_parquet_files(merged.landing.folder)]):
        write_to_landing(
            merged,
            landed("DENSE", FIRST_LOAD_DATE, 2),
            landed("FRESH", FIRST_LOAD_DATE, 2),
        )
        merged.merge_new_loads()
    assert len(older_files) >= 7
    assert_matches_full_rebuild(merged)


def test_large_change_set_triggers_compaction(merged):
    write_to_landing(
        merged, *(row | {"ingestion_date": load_date(1)} for row in history("FRESH", 2))
    )
    merged.merge_new_loads()
    assert merged.table.changes() is None
    write_to_landing(merged, landed("FRESH", FIRST_LOAD_DATE, 2, load_date(2)))
    merged.merge_new_loads()
    assert_matches_full_rebuild(merged)


def test_second_batch_on_same_day_is_merged_regardless_of_mtime(merged, caplog):
    files_before = list_stored_files(merged)
    write_to_landing(
        merged,
        landed(
            "THIN", date(2024, 12, 30), 999, FIRST_LOAD_DATE, load_kind="historical"
        ),
    )
    for path in Path(
        merged.landing.location(Batch(FIRST_LOAD_DATE, "historical"))
    ).iterdir():
        os.utime(path, (0, 1e9))
    with caplog.at_level(logging.INFO, "quotemill"):
        assert merged.merge_new_loads() == [FIRST_LOAD_DATE]
    assert list_stored_files(merged) == files_before and "Building" not in caplog.text
    assert_matches_full_rebuild(merged)


def test_withdrawn_load_is_excluded_until_redelivered(spark, merged):
    bad_records = [
        landed("DENSE", date(2024, 12, 31), 999, load_date(1)),
        landed("BAD", FIRST_LOAD_DATE, 1),
    ]
    baseline_rows = collect_sorted_rows(merged.read())
    write_to_landing(merged, *bad_records)
    merged.merge_new_loads()
    for batch in [Batch(load_date(1), "incremental")] * 2 + [
        Batch(FIRST_LOAD_DATE, "historical")
    ]:
        merged.withdraw(batch)
        assert collect_sorted_rows(merged.read()) == baseline_rows
    rebuild_facts(Landing(spark, merged.landing.folder), merged.table)
    assert collect_sorted_rows(merged.read()) == baseline_rows
    write_to_landing(merged, *bad_records)
    merged.merge_new_loads()
    assert merged.read().count() == len(baseline_rows) + 1


def test_redelivered_batch_replaces_its_original_rows(merged):
    write_to_landing(merged, landed("DENSE", date(2024, 12, 31), 999, load_date(1)))
    merged.merge_new_loads()
    write_to_landing(merged, landed("THIN", FIRST_LOAD_DATE, 1))
    merged.merge_new_loads()
    assert_matches_full_rebuild(merged)


def test_merge_interrupted_before_ledger_write_is_retried(merged, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    write_to_landing(merged, landed("THIN", date(2024, 12, 30), 1, load_date(1)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Intake, "record", raise_interrupted)
        merged.merge_new_loads()
    assert merged.merge_new_loads() == [load_date(1)]
    assert_matches_full_rebuild(merged)
    assert merged.merge_new_loads() == []


def test_incremental_merge_works_after_full_rebuild(merged):
    rebuild_facts(merged.landing, merged.table)
    write_to_landing(merged, landed("DENSE", FIRST_LOAD_DATE, 2))
    merged.merge_new_loads()
    assert_matches_full_rebuild(merged)


def test_withdrawal_after_interrupted_merge_leaves_table_unchanged(merged, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    baseline_rows = collect_sorted_rows(merged.read())
    write_to_landing(merged, landed("BAD", FIRST_LOAD_DATE, 1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Intake, "record", raise_interrupted)
        merged.merge_new_loads()
    assert collect_sorted_rows(merged.read()) == baseline_rows
    write_to_landing(merged, landed("DENSE", load_date(1), None))
    merged.withdraw(Batch(load_date(1), "incremental"))
    assert collect_sorted_rows(merged.read()) == baseline_rows


def test_withdrawal_deletes_and_reverts_facts_without_rewriting_files(merged):
    backfill_records = [
        landed("THIN", date(2024, 1, day), 7, load_date(1)) for day in range(1, 25)
    ]
    write_to_landing(merged, *backfill_records, landed("THIN", None, 1, load_date(1)))
    MergedFacts(merged.landing, merged.table, fold_share=0).merge_new_loads()
    files_before = list_stored_files(merged)
    merged.withdraw(Batch(load_date(1), "incremental"))
    assert list_stored_files(merged) == files_before
    assert merged.table.changes().filter("close IS NULL").count() == 23
    assert_matches_full_rebuild(merged)
    # After the deletes, this bar's 30-bar lookback starts earlier than the stored rows suggest.
    write_to_landing(merged, landed("THIN", date(2024, 4, 1), 9, load_date(2)))
    merged.merge_new_loads()
    assert_matches_full_rebuild(merged)


def test_random_redeliveries_and_withdrawals_match_full_rebuild(merged):
    rng, merged.fold_share = random.Random(3), 5

    def make_random_bar(load_offset):
        day = rng.choice(
            [None, *(FIRST_LOAD_DATE - timedelta(n) for n in range(-3, 200, 29))]
        )
        close = rng.choice([None, 0, 1, 80, 90])
        return landed(rng.choice(["THIN", "FRESH"]), day, close, load_date(load_offset))

    for load_offsets, withdrawn_offset in [((1, 3), 9), ((2, 3), 1), ((1, 2), 3)]:
        write_to_landing(
            merged,
            *(make_random_bar(offset) for offset in load_offsets for _ in range(8)),
        )
        merged.withdraw(Batch(load_date(withdrawn_offset), "incremental"))
        assert_matches_full_rebuild(merged)


def test_reading_table_by_name_after_merges_avoids_shuffle(
    spark, merged, warehouse, set_conf
):
    for offset in (1, 2):
        write_to_landing(
            merged, landed("DENSE", FIRST_LOAD_DATE, offset, load_date(offset))
        )
        merged.merge_new_loads()
    for suffix in ("stored", "changes"):
        spark.sql(f"DROP TABLE {merged.table.name}_{suffix}")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_final_plan(FactTable(warehouse, "facts").read())
    assert "LeftAnti" in plan and "Exchange" not in plan
    assert_matches_full_rebuild(merged)


def test_copied_landing_folder_with_changed_mtimes_is_not_reprocessed(
    spark, merged, tmp_path
):
    def merge_copy():
        return MergedFacts(
            Landing(spark, str(tmp_path / "copy")), merged.table
        ).merge_new_loads()

    for name, rows in {"other": [landed("A", FIRST_LOAD_DATE, 1)], "empty": []}.items():
        write_parquet(f"{merged.landing.folder}/{name}.parquet", RAW_PRICES, rows)
    assert merged.merge_new_loads() == [load_date(1)]
    reset_mtimes(shutil.copytree(merged.landing.folder, tmp_path / "copy"))
    assert merge_copy() == [] and merged.table.changes().count() == 1
    version = merged.table.version()
    with unreadable(list_parquet_files(tmp_path / "copy")):
        assert merge_copy() == []
    assert merged.table.version() == version


def test_files_without_load_kind_are_merged_overwritten_and_withdrawn(
    landing, warehouse
):
    def write_and_merge(name, *records):
        schema = RAW_PRICES.replace(", load_kind string", "")
        write_parquet(f"{landing.folder}/{name}.parquet", schema, records)
        return merger.merge_new_loads()

    os.mkdir(landing.folder)
    merger = MergedFacts(landing, FactTable(warehouse, "facts"), fold_share=9)
    day = load_date(2)
    write_and_merge(load_date(1), landed("A", FIRST_LOAD_DATE, 1))
    assert write_and_merge(day, landed("B", FIRST_LOAD_DATE, 2, day)) == [day]
    assert collect_sorted_rows(merger.read(), "ticker", "close") == [("A", 1), ("B", 2)]
    write_and_merge(f"historical_{day}", landed("A", FIRST_LOAD_DATE, 3, day))
    write_and_merge(day, landed("C", FIRST_LOAD_DATE, 4, day))
    assert collect_sorted_rows(merger.read(), "ticker", "close") == [("A", 3), ("C", 4)]
    merger.withdraw(Batch(day, "historical"))
    assert collect_sorted_rows(merger.read(), "ticker", "close") == [("A", 1), ("C", 4)]
    assert {path.stem for path in list_parquet_files(landing.folder)} == {
        str(load_date(1)),
        str(day),
    }


def test_rows_without_ingestion_date_are_merged_and_withdrawn(landing, warehouse):
    def write_file(name, schema, **closes):
        records = [
            landed(ticker, FIRST_LOAD_DATE, close, ingestion_date=None)
            for ticker, close in closes.items()
        ]
        write_parquet(f"{landing.folder}/{name}.parquet", schema, records)

    merger = MergedFacts(landing, FactTable(warehouse, "facts"), fold_share=9)
    write_to_landing(
        merger, landed("A", FIRST_LOAD_DATE, 1), landed("B", FIRST_LOAD_DATE, 1)
    )
    merger.merge_new_loads()
    write_file(load_date(2), RAW_PRICES.replace(", ingestion_date date", ""), A=2)
    write_file("export", RAW_PRICES, B=9, C=9)
    assert merger.merge_new_loads() == [UNKNOWN_DAY, load_date(2)]
    assert collect_sorted_rows(merger.read(), "ticker", "close") == [
        ("A", 2),
        ("B", 1),
        ("C", 9),
    ]
    assert_matches_full_rebuild(merger)
    merger.withdraw(Batch(load_date(2), "incremental"))
    assert collect_sorted_rows(merger.read(), "ticker", "close") == [
        ("A", 1),
        ("B", 1),
        ("C", 9),
    ]


def test_rows_collected_to_driver_depend_only_on_new_files(spark, merged, monkeypatch):
    def merge_and_count_collected_rows(load_offset):
        write_to_landing(
            merged,
            landed("DENSE", FIRST_LOAD_DATE, load_offset, load_date(load_offset)),
        )
        files_df = RawFolder(spark, merged.landing.folder).listing()
        df_class, row_counts = type(files_df), []
        original_collect = df_class.collect

        def collect_spy(df):
            row_counts.append(len(rows := original_collect(df)))
            return rows

        with monkeypatch.context() as patch:
            patch.setattr(df_class, "collect", collect_spy)
            patch.delattr(RawFolder, "listing")
            new_files_df = files_df.filter(
                files_df.file.contains(str(load_date(load_offset)))
            )
            assert merged.merge_new_loads(arrived=new_files_df) == [
                load_date(load_offset)
            ]
        return sum(row_counts)

    baseline_count = merge_and_count_collected_rows(1)
    write_to_landing(
        merged,
        *(
            landed("DENSE", FIRST_LOAD_DATE, 1, load_date(offset))
            for offset in range(2, 30)
        ),
    )
    merged.merge_new_loads()
    assert merge_and_count_collected_rows(30) == baseline_count
    assert_matches_full_rebuild(merged)


def test_upsert_query_merges_later_loads_one_day_at_a_time(
    spark, data_dir, monkeypatch
):
    original_merge = MergedFacts.merge_new_loads
    merged_dates = []

    def merge_spy(merger, through):
        merged_dates.append(original_merge(merger, through))

    monkeypatch.setattr(MergedFacts, "merge_new_loads", merge_spy)
    upsert_asset_prices(spark, data_dir)
    assert merged_dates[1:] == [[date(2026, 6, 1)], [date(2026, 6, 2)]]


@pytest.fixture
def large(spark, landing, warehouse, monkeypatch, set_conf):
    """Return a merger that simulates 256 MB of landed files and changes too large to broadcast."""
    monkeypatch.setattr(Intake, "landed_bytes", lambda _: 256 << 20)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    days = [FIRST_LOAD_DATE - timedelta(offset) for offset in range(1, 81)]
    records = [
        landed(ticker, day, 5, FIRST_LOAD_DATE) for ticker in "ABCDE" for day in days
    ]
    landing.write(make_raw_df(spark, records))
    return MergedFacts(landing, FactTable(warehouse, "facts"))


def max_task_share(facts_df):
    rows_per_partition = Counter(
        partition_id
        for (partition_id,) in facts_df.select(spark_partition_id()).collect()
    )
    return max(rows_per_partition.values()) / rows_per_partition.total()


def test_merged_facts_are_read_in_parallel(large):
    large.merge_new_loads()
    write_to_landing(large, landed("A", FIRST_LOAD_DATE, 2))
    large.merge_new_loads()
    assert max_task_share(large.read()) < 0.25
    assert_matches_full_rebuild(large)


def test_streaming_refresh_merges_overwritten_file_and_keeps_parallelism(
    spark, large, warehouse, tmp_path
):
    tables = MarketTables.within(warehouse)
    run = StreamRun(str(tmp_path / "progress"))
    tables.dimension.replace(make_df(spark, REF_ASSETS, [{"ticker": "A"}]))
    for ticker in ("A", "FRESH"):
        path = f"{large.landing.folder}/{load_date(1)}.parquet"
        write_parquet(path, RAW_PRICES, [landed(ticker, FIRST_LOAD_DATE, 2)])
        stream_merger = refresh_on_arrival(large.landing, tables, run)
    assert max_task_share(stream_merger.read()) < 0.25
    assert tables.mart.read().count() == 401
    assert_matches_full_rebuild(stream_merger)


def test_facts_are_read_in_parallel_after_withdrawal(large):
    write_to_landing(
        large,
        landed("A", FIRST_LOAD_DATE - timedelta(1), 9, load_date(1)),
        landed("B", FIRST_LOAD_DATE, 9),
    )
    large.merge_new_loads()
    large.withdraw(Batch(load_date(1), "incremental"))
    assert max_task_share(large.read()) < 0.25
    assert_matches_full_rebuild(large)


def test_initial_build_repartitions_non_skewed_tickers_once(large, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        large, "_store", lambda facts_df, _: captured_dfs.append(facts_df)
    )
    monkeypatch.setattr(large.table, "publish", lambda: None)
    large.merge_new_loads()
    assert "REPARTITION_BY_COL" in get_final_plan(*captured_dfs)
    assert collect_sorted_rows(*captured_dfs, *FACT_COLUMNS) == collect_sorted_rows(
        build_facts(large.landing.read())
    )


def test_streaming_refresh_handles_new_and_deleted_files_in_one_merge(
    spark, large, warehouse, tmp_path
):
    tables = MarketTables.within(warehouse)
    run = StreamRun(str(tmp_path / "progress"))
    tables.dimension.replace(make_df(spark, REF_ASSETS, [{"ticker": "A"}]))
    deleted_path, new_path = (
        Path(large.landing.folder, f"{load_date(n)}.parquet") for n in (1, 2)
    )
    write_parquet(
        str(deleted_path),
        RAW_PRICES,
        [landed("GONE", date(2020, 1, 1), 2, load_date(1))],
    )
    refresh_on_arrival(large.landing, tables, run)
    deleted_path.unlink()
    write_parquet(str(new_path), RAW_PRICES, [landed("A", load_date(1), 3)])
    stream_merger = refresh_on_arrival(large.landing, tables, run)
    assert tables.facts.version() == (1, 1)
    assert collect_sorted_rows(tables.mart.read(), "date") == collect_sorted_rows(
        stream_merger.read(), "date"
    )
    assert_matches_full_rebuild(stream_merger)


def test_large_withdrawal_shuffles_only_rows_near_withdrawn_keys(merged, monkeypatch):
    early_date = date(2023, 6, 1)
    late_date = date(2024, 12, 1)
    keys = [
        ("DENSE", late_date),
        ("DENSE", None),
        ("THIN", early_date),
        (None, early_date),
        ("FRESH", late_date),
    ]
    write_to_landing(
        merged, *(landed(ticker, day, 9, load_date(2)) for ticker, day in keys)
    )
    write_to_landing(
        merged,
        landed("DENSE", None, 4, load_date(1)),
        landed(None, early_date, 4, load_date(1)),
    )
    merged.merge_new_loads()
    input_row_counts = []

    def filter_by_keys_spy(df, keys, how):
        input_row_counts.append(df.count())
        return filter_by_keys(df, keys, how)

    monkeypatch.setattr("quotemill.operators.joins.BROADCAST_ROW_LIMIT", 4)
    monkeypatch.setattr("quotemill.plans.merge.filter_by_keys", filter_by_keys_spy)
    merged.withdraw(Batch(load_date(2), "incremental"))
    assert input_row_counts == [3]
    assert_matches_full_rebuild(merged)
