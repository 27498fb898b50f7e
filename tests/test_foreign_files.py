"""Tests for external files with varying column types and layouts. All prices are synthetic."""

import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotemill.cli import main
from quotemill.operators.indicators import build_facts
from quotemill.plans.daily import MarketTables
from quotemill.plans.fact_table import FactTable
from quotemill.plans.facts import rebuild_facts
from quotemill.plans.merge import MergedFacts
from quotemill.schemas import BATCH_COLUMNS, INCREMENTAL, RAW_PRICES, REF_ASSETS
from quotemill.sources import raw_folder
from quotemill.sources.landing import Batch, Landing
from quotemill.sources.raw_folder import UNKNOWN_DAY
from quotemill.streaming.refresh import refresh_on_arrival
from quotemill.streaming.sinks import StreamRun
from tests.builders import (
    make_arrow_table,
    make_df,
    january,
    landed,
    make_raw_df,
    collect_sorted_rows,
)
from tests.probes import (
    list_parquet_files,
    get_final_plan,
    get_scanned_paths,
    unreadable,
)

BAR = landed("A", january(1), 2.5, open=1.5, volume=7.0)

# Each case is (column name, stored value, stored Arrow type, expected value when read).
STORED_TYPE_CASES = [
    ("volume", 2**40, pa.int64(), 2.0**40),
    ("volume", -7, pa.int32(), -7.0),
    ("volume", 255, pa.uint8(), 255.0),
    ("volume", 2**32 - 1, pa.uint32(), 2.0**32 - 1),
    ("volume", 2**63, pa.uint64(), 2.0**63),
    ("volume", None, pa.null(), None),
    ("close", 0.25, pa.float32(), 0.25),
    ("close", Decimal("12.3456"), pa.decimal128(30, 4), 12.3456),
    ("close", "1.5e2", pa.string(), 150.0),
    ("close", "N/A", pa.string(), None),
    ("date", "2024-01-05 23:30:00", pa.string(), january(5)),
    ("date", "2024-02-30", pa.string(), None),
    ("date", -1, pa.int32(), date(1969, 12, 31)),
    ("date", None, pa.null(), None),
    ("ingestion_date", "2024-01-09", pa.large_string(), january(9)),
    ("ingestion_date", "yesterday", pa.string(), UNKNOWN_DAY),
    ("ingestion_date", datetime(2024, 1, 9, 0, 30), pa.timestamp("ns"), january(9)),
    (
        "ingestion_date",
        datetime(2024, 1, 9, 0, 30),
        pa.timestamp("us", "UTC"),
        january(9),
    ),
    ("ingestion_date", datetime(2024, 1, 9, 23, 30), pa.timestamp("ms"), january(9)),
    ("ticker", 7203, pa.int64(), "7203"),
    ("asset_class", "etf", pa.dictionary(pa.int8(), pa.string()), "etf"),
    ("load_kind", None, pa.null(), INCREMENTAL),
]


def write_bar_file(landing, name, **columns):
    """Write a single-bar Parquet file with the given column overrides and return its path."""
    table = make_arrow_table(RAW_PRICES, [BAR])
    path = Path(landing.folder, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(dict(zip(table.column_names, table.columns)) | columns), path
    )
    return path


def truncate_file(path):
    """Corrupt a file by truncating it, simulating an interrupted upload."""
    path.write_bytes(path.read_bytes()[:200] + b"\xff" * 8)


def test_stored_types_are_cast_to_the_raw_schema(spark, landing):
    for index, (name, value, arrow_type, _) in enumerate(STORED_TYPE_CASES):
        write_bar_file(
            landing, f"{index}.parquet", **{name: pa.array([value], arrow_type)}
        )
    actual_df = landing.read()
    expected_df = make_raw_df(
        spark, [BAR | {name: expected} for name, _, _, expected in STORED_TYPE_CASES]
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_files_with_same_schema_share_one_scan_with_predicate_pushdown(
    landing, set_conf
):
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    for index in range(20):
        write_bar_file(landing, f"{index}.parquet", volume=pa.array([index]))
    volumes_df = landing.read().filter("ticker = 'A'").select("volume")
    assert get_scanned_paths(volumes_df) == [[landing.folder]]
    plan = get_final_plan(volumes_df)
    assert "EqualTo(ticker,A)" in plan
    scanned_fields = re.findall(r"[<,]([a-z]\w*:\w+)", plan.partition("ReadSchema")[2])
    assert scanned_fields == ["volume:bigint", "ticker:string"]


def test_partition_value_overrides_file_column(landing):
    timestamps = pa.array([datetime(2024, 1, 9)], pa.timestamp("ns"))
    write_bar_file(
        landing, f"ingestion_date={january(7)}/0.parquet", ingestion_date=timestamps
    )
    assert collect_sorted_rows(landing.read(), "ingestion_date") == [(january(7),)]


def test_file_rewritten_with_different_types_is_not_merged_again(landing, warehouse):
    merger = MergedFacts(landing, FactTable(warehouse, "facts"))
    write_bar_file(
        landing,
        "a.parquet",
        volume=pa.array([7]),
        ingestion_date=pa.array([str(january(2))]),
    )
    assert merger.merge_new_loads() == [january(2)]
    write_bar_file(landing, "a.parquet")
    assert merger.merge_new_loads() == []
    assert collect_sorted_rows(merger.read(), "date", "close", "volume") == [
        (january(1), 2.5, 7)
    ]


def test_truncated_file_is_reported_and_facts_are_unchanged(landing, warehouse):
    merger = MergedFacts(landing, FactTable(warehouse, "facts"), fold_share=9)
    write_bar_file(landing, "whole.parquet")
    merger.merge_new_loads()
    truncate_file(write_bar_file(landing, "late/half.parquet"))
    for job in (merger.merge_new_loads, lambda: rebuild_facts(landing, merger.table)):
        with pytest.raises(raw_folder.UnreadableFileError, match="late/half.parquet"):
            job()
    assert collect_sorted_rows(merger.read(), "ticker") == [("A",)]
    write_bar_file(landing, "late/half.parquet", ticker=pa.array(["B"]))
    merger.merge_new_loads()
    assert collect_sorted_rows(merger.read(), "ticker") == [("A",), ("B",)]


def test_truncated_file_is_reported_on_spark_only_filesystem(spark, landing, tmp_path):
    truncate_file(write_bar_file(landing, "half.parquet"))
    Path(landing.folder, "note").write_text("ok")
    spark.conf.set("fs.viewfs.mounttable.uploads.link./lake", tmp_path.as_uri())
    with pytest.raises(raw_folder.UnreadableFileError, match="(?s)half.parquet.*note"):
        Landing(spark, "viewfs://uploads/lake/landing").read()


def test_inventory_counts_files_per_encoding(spark, landing, tmp_path):
    landing.write(make_raw_df(spark, [BAR]))
    external_paths = [
        write_bar_file(landing, f"{n}.parquet", volume=pa.array([n])) for n in range(3)
    ]
    truncate_file(write_bar_file(landing, "half.parquet"))
    main(
        ["inventory", "--landing", landing.folder, "--save-to", f"{tmp_path}/inventory"]
    )
    inventory_df = spark.read.parquet(f"{tmp_path}/inventory")
    expected = [("date volume=bigint", 3), ("own", 1), ("unreadable", 1)]
    assert collect_sorted_rows(inventory_df, "encoding", "files") == expected
    total_bytes = sum(path.stat().st_size for path in external_paths)
    assert (total_bytes, f"file:{external_paths[0]}") in collect_sorted_rows(
        inventory_df, "bytes", "first_path"
    )


@pytest.mark.parametrize("is_own", [True, False])
def test_rows_in_null_partitions_are_merged_and_withdrawn(
    spark, landing, warehouse, is_own
):
    null_partition_records = [
        BAR | {"ticker": "B", "ingestion_date": None},
        BAR | {"ticker": "C", "load_kind": None},
    ]
    merger = MergedFacts(landing, FactTable(warehouse, "facts"), fold_share=9)
    landing.write(make_raw_df(spark, [BAR]))
    merger.merge_new_loads()
    if is_own:
        landing.write(make_raw_df(spark, null_partition_records))
    else:
        make_raw_df(spark, null_partition_records).write.parquet(
            landing.folder, "append", list(BATCH_COLUMNS)
        )
    assert merger.merge_new_loads() == [UNKNOWN_DAY, january(2)]
    assert collect_sorted_rows(merger.read(), "ticker") == [("A",), ("B",), ("C",)]
    assert collect_sorted_rows(merger.read()) == collect_sorted_rows(
        build_facts(landing.read())
    )
    assert landing.withdraw(Batch(january(2), INCREMENTAL))
    assert collect_sorted_rows(landing.read(), "ticker") == [("B",)]
    assert landing.withdraw(Batch(UNKNOWN_DAY, INCREMENTAL))
    assert landing.read().isEmpty()


@pytest.mark.parametrize(
    "layout", [("asset_class", *BATCH_COLUMNS), BATCH_COLUMNS[::-1]]
)
def test_withdraws_batch_from_any_partition_layout(spark, landing, layout):
    records = [BAR, BAR | {"asset_class": "etf"}, BAR | {"ingestion_date": january(3)}]
    make_raw_df(spark, records).write.partitionBy(*layout).parquet(landing.folder)
    assert landing.withdraw(Batch(january(2), INCREMENTAL))
    for df in (landing.read(), spark.read.parquet(landing.folder)):
        assert collect_sorted_rows(df, "ingestion_date") == [(january(3),)]


def test_sibling_partitioned_directories_share_one_scan_with_pruning(spark, landing):
    records = [BAR | {"ticker": ticker} for ticker in ("A", "^B+C=D/E 100%é", None)]
    for load_id in range(3):
        make_raw_df(spark, records).write.partitionBy("ticker").parquet(
            f"{landing.folder}/{load_id}"
        )
    raw_df = landing.read()
    assert get_scanned_paths(raw_df) == [[landing.folder]]
    assert collect_sorted_rows(raw_df) == collect_sorted_rows(
        make_raw_df(spark, records * 3)
    )
    with unreadable(
        path
        for path in list_parquet_files(landing.folder)
        if "ticker=A" not in str(path)
    ):
        assert (
            collect_sorted_rows(raw_df.filter("ticker = 'A'"), "close") == [(2.5,)] * 3
        )


def test_batch_in_nested_landing_directory_is_merged_and_withdrawn(
    spark, landing, warehouse
):
    merger = MergedFacts(landing, FactTable(warehouse, "facts"), fold_share=9)
    landing.write(make_raw_df(spark, [BAR]))
    revised_bar = landed("A", january(1), 9.0, january(3))
    Landing(spark, f"{landing.folder}/other").write(make_raw_df(spark, [revised_bar]))
    assert merger.merge_new_loads() == [january(2), january(3)]
    assert collect_sorted_rows(merger.read(), "close") == [(9,)]
    merger.withdraw(Batch(january(3), INCREMENTAL))
    assert (
        collect_sorted_rows(merger.read(), "close")
        == collect_sorted_rows(landing.read(), "close")
        == [(2.5,)]
    )


@pytest.mark.parametrize("is_delivered_again", [True, False])
def test_streaming_refresh_recovers_after_truncated_file(
    spark, landing, warehouse, is_delivered_again
):
    def run_refresh():
        return refresh_on_arrival(Landing(spark, landing.folder), tables, stream_run)

    tables = MarketTables.within(warehouse)
    stream_run = StreamRun(f"{landing.folder}_progress")
    tables.dimension.replace(make_df(spark, REF_ASSETS, []))
    write_bar_file(landing, "whole.parquet", volume=pa.array([7]))
    run_refresh()
    truncate_file(truncated_path := write_bar_file(landing, "half.parquet"))
    write_bar_file(landing, "beside.parquet", ticker=pa.array(["B"]))
    with pytest.raises(Exception, match="no Parquet footer"):
        run_refresh()
    truncated_path.unlink()
    if is_delivered_again:
        write_bar_file(
            landing, "half.parquet", ticker=pa.array(["C"]), close=pa.array(["3"])
        )
    run_refresh()
    expected_tickers = "ABC" if is_delivered_again else "AB"
    assert collect_sorted_rows(tables.mart.read(), "ticker_short") == [
        (ticker,) for ticker in expected_tickers
    ]
