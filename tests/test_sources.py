"""Test panel unpivoting, quarantine of invalid records and reads of externally written Parquet."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from quotemill.plans.feeds import ingest_feeds
from quotemill.plans.quarantine import ACCEPTED, QUARANTINED, read_outcome
from quotemill.plans.upkeep import validate_landing
from quotemill.schemas import PANEL_FILES
from quotemill.sources.datasets import read_table
from quotemill.sources.foreign_parquet import (
    compute_daily_stats,
    read_dated_parquet,
    read_file_sets,
)
from quotemill.sources.landing import Landing
from quotemill.sources.panels import (
    PANEL_FIELDS,
    split_panel_lines,
    read_panel_lines,
    unpivot_columns,
    unpivot_panels,
)
from tests.builders import NAN, make_df, january, collect_sorted_rows


def test_unpivot_preserves_ticker_names_and_all_null_days(spark):
    schema = "Date date, `D.DE__Close` double, `D.DE__Adj Close` double, a__CLOSE int, note string"
    record = {
        "Date": january(5),
        "D.DE__Close": 2.0,
        "D.DE__Adj Close": 1.0,
        "a__CLOSE": 3,
    }
    bars_df = unpivot_columns(make_df(spark, schema, [record, {"Date": january(6)}]))
    assert bars_df.columns == ["date", "ticker", *PANEL_FIELDS]
    assert collect_sorted_rows(
        bars_df, "date", "ticker", "close", "adj_close", "volume"
    ) == [
        (january(5), "D.DE", 2, 1, None),
        (january(5), "a", 3, 3, None),
        (january(6), "D.DE", None, None, None),
        (january(6), "a", None, None, None),
    ]


def test_unpivot_omits_adj_close_for_already_adjusted_panel(spark):
    panel_df = make_df(spark, "Date date, A__Close double", [{"A__Close": NAN}])
    assert collect_sorted_rows(unpivot_columns(panel_df)) == [
        (None, "A", None, None, None, None, None)
    ]
    with pytest.raises(ValueError, match="TICKER__Close"):
        unpivot_columns(panel_df.select("Date"))


def test_feed_ingestion_preserves_rejected_lines_and_is_idempotent(
    spark, odd_dir, warehouse
):
    lines_df = read_table(spark, odd_dir, "feed_lines")
    table = warehouse.table("bars")
    for _ in range(2):
        ingest_feeds(lines_df.filter("file_format = 'csv'"), table)
    accepted_df = read_outcome(table, ACCEPTED)
    quarantined_df = read_outcome(table, QUARANTINED)
    assert (
        collect_sorted_rows(accepted_df, "ticker", "close")
        == [("#A", 1)] * 2 + [("A.DE", 1.5)] * 2
    )
    assert (
        accepted_df.count() + quarantined_df.count()
        == lines_df.filter("file_format = 'csv'").count()
    )
    assert (
        collect_sorted_rows(quarantined_df.filter("reject_reason = 'no_date'"), "line")
        == [("A,2026-13-01,1,1,1,1,1",)] * 2
    )


def test_every_landed_row_is_accepted_or_quarantined(spark, odd_dir, warehouse):
    landing = Landing(spark, f"{odd_dir}/raw_prices.parquet")
    validated_table = warehouse.table("checked")
    validate_landing(landing, validated_table)
    assert validated_table.read().count() == landing.read().count()
    assert collect_sorted_rows(
        read_outcome(validated_table, ACCEPTED).select("reasons").distinct()
    ) == [("",)]


def test_all_date_encodings_yield_same_utc_dates(spark, tmp_path):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2024, 1, 1),
        datetime(2024, 1, 1, 23, 59, 59, 999999),
    ]
    columns = {"ticker": ["A", "A", "B"], "close": [NAN, 1.0, 2.0]}
    nanos_table = pa.table(
        {"date": pa.array(timestamps, pa.timestamp("ns")), **columns}
    )
    paths = {
        encoding: str(tmp_path / encoding) for encoding in ("date", "int96", "nanos")
    }
    pq.write_table(
        pa.table({"date": [ts.date() for ts in timestamps], **columns}), paths["date"]
    )
    pq.write_table(nanos_table, paths["int96"], use_deprecated_int96_timestamps=True)
    pq.write_table(nanos_table, paths["nanos"])
    stats_df = compute_daily_stats(
        read_file_sets(spark, paths, "ticker string, close double")
    )
    assert collect_sorted_rows(stats_df) == [
        (encoding, *daily_stats)
        for encoding in paths
        for daily_stats in [(date(1969, 12, 31), 1, 1, None), (january(1), 2, 2, 2)]
    ]


def test_pre_gregorian_dates_are_not_rebased(spark, tmp_path):
    path = str(tmp_path / "old.parquet")
    pq.write_table(pa.table({"date": [date(1500, 3, 1)], "close": [1.0]}), path)
    bars_df = read_dated_parquet(spark, path, "date", "close double")
    assert collect_sorted_rows(bars_df) == [(date(1500, 3, 1), 1)]


def test_large_panel_is_read_and_parsed_in_parallel(spark, tmp_path, set_conf):
    csv_lines = (
        f"2024-01-05,{n},{-n}" + ("\r\n", "\n\n", "\r1\n")[n % 3]
        for n in range(1, 3_001)
    )
    content = "\r\nDate,A__Close,b__Adj Close\n" + "".join(csv_lines)
    (tmp_path / "large.csv").write_bytes(content.encode())
    (tmp_path / "header.csv").write_text("Date,C__Close")
    set_conf("spark.sql.files.maxPartitionBytes", "10000")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines_df = read_panel_lines(spark, str(tmp_path), january(6))
    bars_df = unpivot_panels(lines_df, stripe_bytes=2_000).withColumn(
        "task", spark_partition_id()
    )
    assert lines_df.select(spark_partition_id()).distinct().count() > 5
    assert bars_df.select("task").distinct().count() > 5

    whole_file_df = make_df(spark, PANEL_FILES, [{"file_id": 1, "content": content}])
    columns = ("line_no", "ticker", "date", *PANEL_FIELDS)
    assert collect_sorted_rows(bars_df, *columns) == collect_sorted_rows(
        unpivot_panels(split_panel_lines(whole_file_df)), *columns
    )
    assert bars_df.filter("close = line_no").count() == 3_000
