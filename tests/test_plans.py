"""Tests for the physical plan properties that determine how the queries scale."""

import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import (
    col,
    current_date,
    date_from_unix_date,
    lit,
    spark_partition_id,
    when,
)

from quotemill.operators import joins
from quotemill.operators.bars import daily_bars
from quotemill.plans.upkeep import drop_superseded_rows, validate_landing
from quotemill.registry import get_all_queries
from quotemill.schemas import RAW_PRICES
from quotemill.session import INITIAL_SHUFFLE_PARTITIONS
from quotemill.sources.flat_folder import FlatFolder
from tests.builders import (
    january,
    landed,
    make_raw_df,
    collect_sorted_rows,
    write_parquet,
)
from tests.probes import get_final_plan, get_last_write_plan


@pytest.fixture
def plan_of(spark, data_dir, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    return lambda name: get_final_plan(get_all_queries()[name](spark, data_dir))


@pytest.mark.parametrize(
    "name",
    ["asset_prices_as_of", "crypto_mart_preview", "max_drawdown", "resample_bars"],
)
def test_time_series_queries_use_two_shuffles_and_no_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count("Exchange hashpartitioning") == 2
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_close_price_scan_prunes_columns_and_pushes_down_filters(plan_of):
    plan = plan_of("fill_calendar_gaps")
    assert (
        "ReadSchema: struct<date:date,close:double,ticker:string,ingestion_date:date>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(close), IsNotNull(date)]" in plan


@pytest.mark.parametrize(
    "name",
    ["sector_correlations", "turnover_concentration", "turnover_rollup", "batch_audit"],
)
def test_branches_share_one_scan(plan_of, name):
    assert len(re.findall(r"FileScan.*raw_prices", plan_of(name))) == 1


def test_hot_ticker_is_deduplicated_before_shuffle(spark):
    raw_df = spark.range(0, 90_000, numPartitions=3).select(
        lit("HOT").alias("ticker"),
        date_from_unix_date((col("id") % 10).cast("int")).alias("date"),
        col("id").cast("double").alias("close"),
        current_date().alias("ingestion_date"),
    )
    bars_df = daily_bars(raw_df)
    assert len(bars_df.collect()) == 10
    final_plan = bars_df._jdf.queryExecution().executedPlan().finalPhysicalPlan()
    shuffle_stats = final_plan.collectLeaves().head().getRuntimeStatistics()
    assert shuffle_stats.rowCount().get() == 3 * 10


def test_rows_of_skewed_bar_key_are_spread_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    raw_df = spark.range(8_000).select(
        lit("HOT").alias("ticker"),
        lit(None).cast("date").alias("date"),
        col("id").cast("double").alias("close"),
        date_from_unix_date((col("id") % 2).cast("int")).alias("ingestion_date"),
    )
    partition_counts_df = (
        drop_superseded_rows(raw_df, crowded_rows=100)
        .groupBy(spark_partition_id())
        .count()
    )
    partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(partition_sizes) == 4_000
    assert max(partition_sizes) < 1_000


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(
    spark, set_conf, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 10)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    join_key = when(col("id") % 10 > 0, 0).otherwise(col("id") % 1_000).alias("key")
    skewed_df = spark.range(0, 50_000, numPartitions=8).select("id", join_key)
    lookup_df = joins.prepare_lookup_table(skewed_df.groupBy("key").count())
    assert "SortMergeJoin(skew=true)" in get_final_plan(
        skewed_df.join(lookup_df, "key")
    )


def test_listed_files_are_read_without_per_row_filename_regex(spark, tmp_path):
    for name in ("2024-01-02", "notes"):
        write_parquet(
            tmp_path / f"{name}.parquet", RAW_PRICES, [landed(name, january(1), 1)]
        )
    flat_folder = FlatFolder(spark, str(tmp_path))
    df = flat_folder.read_files(
        flat_folder.listing().withColumn("encoding", lit("date"))
    ).select("ticker")
    assert "RLIKE" not in get_final_plan(df)
    assert (
        collect_sorted_rows(df)
        == collect_sorted_rows(flat_folder.read(), "ticker")
        == [("2024-01-02",)]
    )


@pytest.mark.parametrize("batches", [3, INITIAL_SHUFFLE_PARTITIONS + 3])
def test_landing_write_plan_has_no_sort(spark, landing, batches):
    load_dates = [january(2) + timedelta(n % batches) for n in range(2 * batches)]
    raw_df = make_raw_df(
        spark, [landed("A", january(1), n, day) for n, day in enumerate(load_dates)]
    )
    landing.write(raw_df.coalesce(1))
    assert "Sort" not in get_last_write_plan(spark)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    assert collect_sorted_rows(landing.read()) == collect_sorted_rows(raw_df)


def test_validated_rows_are_written_without_sort(spark, landing, warehouse):
    landing.write(
        make_raw_df(spark, [landed("A", january(1), close) for close in (1, -1, 2)])
    )
    validated_table = warehouse.table("checked")
    validate_landing(landing, validated_table)
    assert "Sort" not in get_last_write_plan(spark)
    outcomes = collect_sorted_rows(validated_table.read(), "close", "outcome")
    assert outcomes == [(-1, "quarantined"), (1, "accepted"), (2, "accepted")]
