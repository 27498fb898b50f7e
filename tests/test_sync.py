"""Test that the landing zone and fact table stay in sync with a flat source directory."""

import shutil
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotemill.operators.indicators import build_facts
from quotemill.plans.fact_table import FactTable
from quotemill.plans.ledger import Intake
from quotemill.plans.sync import sync_flat_folder
from quotemill.schemas import HISTORICAL, INCREMENTAL, RAW_COLUMNS, RAW_PRICES
from quotemill.sources.landing import Batch, Landing
from tests.builders import NAN, make_arrow_table, january, landed, collect_sorted_rows
from tests.probes import list_parquet_files, reset_mtimes, unreadable

NO_CHANGES = ([], [], [])


def write_load_file(path, *records):
    pq.write_table(
        make_arrow_table(RAW_PRICES, records).drop_columns("load_kind"), path
    )


def daily(day):
    return Batch(january(day), INCREMENTAL)


@pytest.fixture
def flat(tmp_path):
    source_dir = tmp_path / "flat"
    source_dir.mkdir()
    history = [landed("A", january(day), 10.0, january(20)) for day in range(1, 20)]
    invalid_records = [landed("A", None, NAN, january(20))] * 2
    write_load_file(source_dir / "historical_2024-01-20.1.parquet", *history)
    write_load_file(source_dir / "historical_2024-01-20.2.parquet", *invalid_records)
    write_load_file(source_dir / "2024-01-20.parquet", landed("A", january(19), 99.0))
    write_load_file(
        source_dir / "2024-01-21.parquet",
        *(landed(ticker, january(20), 2.0) for ticker in "AB"),
    )
    (source_dir / "notes.txt").write_text("No load.")
    return source_dir


@pytest.fixture
def sync(spark, warehouse, flat, landing):
    """Sync as a new job would and compare the facts with a full rebuild from the landing zone."""

    def run_sync(source_dir=flat, landing_dir=landing.folder):
        facts = FactTable(warehouse, "facts")
        report = sync_flat_folder(str(source_dir), str(landing_dir), facts)
        raw_df = spark.read.schema(RAW_PRICES).parquet(str(landing_dir))
        assert collect_sorted_rows(spark.table(facts.name)) == collect_sorted_rows(
            build_facts(raw_df)
        )
        return report

    return run_sync


def modify_source_files(flat):
    (flat / "2024-01-20.parquet").unlink()
    write_load_file(flat / "2024-01-21.parquet", landed("A", january(20), 3.0))
    timestamps = pa.array([datetime(2024, 1, 21, 23, 30)], pa.timestamp("ns"))
    partial_schema_table = pa.table(
        {"date": timestamps, "ticker": ["C"], "close": [4.0]}
    )
    pq.write_table(partial_schema_table, flat / "2024-01-22.parquet")


def assert_syncs_changes(spark, landing):
    raw_df = spark.read.parquet(landing.folder)
    assert raw_df.columns == list(RAW_COLUMNS)
    without_history_df = raw_df.filter("close IS DISTINCT FROM 10")
    assert collect_sorted_rows(
        without_history_df, "ticker", "date", "close", "load_kind"
    ) == [
        *[("A", None, None, HISTORICAL)] * 2,
        ("A", january(20), 3, INCREMENTAL),
        ("C", january(21), 4, INCREMENTAL),
    ]
    assert pq.read_table(landing.folder).num_rows == 23


def test_syncs_added_overwritten_and_deleted_files(spark, sync, flat, landing):
    backfill = Batch(january(20), HISTORICAL)
    assert sync() == ([backfill, daily(20), daily(21)], [], [])
    backfill_files = list_parquet_files(landing.location(backfill))
    modify_source_files(flat)
    source_contents = {path: path.read_bytes() for path in flat.iterdir()}
    with unreadable(list(flat.glob("historical_*"))):
        assert sync() == ([daily(22)], [daily(21)], [daily(20)])
    assert_syncs_changes(spark, landing)
    assert list_parquet_files(landing.location(backfill)) == backfill_files
    assert {path: path.read_bytes() for path in flat.iterdir()} == source_contents


def test_sync_is_noop_after_copying_touching_and_splitting_files(
    sync, flat, landing, tmp_path
):
    sync()
    copied_dirs = [
        shutil.copytree(directory, f"{directory} copy")
        for directory in (flat, landing.folder)
    ]
    for i, ticker in enumerate("AB"):
        write_load_file(
            f"{copied_dirs[0]}/2024-01-21{'_1' * i}.parquet",
            landed(ticker, january(20), 2.0),
        )
    reset_mtimes(tmp_path)
    files_before = list_parquet_files(copied_dirs[1])
    assert sync(*copied_dirs) == NO_CHANGES
    assert list_parquet_files(copied_dirs[1]) == files_before


def test_sync_recovers_from_failure_at_each_step(
    spark, sync, flat, landing, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    sync()
    modify_source_files(flat)
    for step in [(Landing, "withdraw"), (Landing, "write"), (Intake, "record")]:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(*step, raise_interrupted)
            sync()
    assert sync() == NO_CHANGES
    assert_syncs_changes(spark, landing)


def test_sync_accepts_empty_source_and_rejects_missing_or_overlapping_dirs(
    sync, flat, tmp_path
):
    (tmp_path / "empty").mkdir()
    write_load_file(tmp_path / "empty/2024-01-01.parquet")
    assert sync(tmp_path / "empty") == NO_CHANGES
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        sync(tmp_path / "mistyped")
    with pytest.raises(ValueError, match="apart"):
        sync(flat, flat / "landing")
