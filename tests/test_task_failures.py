"""Test that retrying partially completed tasks, as after executor loss, does not change results."""

from pyspark.sql.functions import col

from quotemill.operators.ranking import with_position
from quotemill.schemas import RAW_COLUMNS
from quotemill.session import checkpoint, get_shared_dir
from quotemill.sources import files
from quotemill.sources.datasets import read_table
from tests.builders import collect_sorted_rows


def test_task_retries_do_not_duplicate_landed_rows(spark, flaky, odd_dir, landing):
    raw_df = (
        read_table(spark, odd_dir, "raw_prices")
        .filter("ingestion_date >= '2026-06-01'")
        .dropna()
    )
    landing.write(flaky(raw_df))
    expected_df = raw_df.select(*RAW_COLUMNS)
    assert landing.read().count() == expected_df.count()
    assert landing.read().exceptAll(expected_df).isEmpty()


def test_task_retries_do_not_duplicate_table_rows(spark, flaky, warehouse):
    table = warehouse.table("numbers")
    df = spark.range(1_000)
    table.replace(flaky(df))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


def test_task_retries_do_not_change_row_positions(spark, flaky):
    df = spark.range(1_000).withColumn("team", col("id") % 2)
    ranked_df = with_position(flaky(df), ["team"], ["id"])
    assert collect_sorted_rows(ranked_df, "id", "position") == [
        (row_id, row_id // 2) for row_id in range(1_000)
    ]


def test_checkpoints_use_shared_dir_instead_of_executor_storage(spark):
    pattern = f"{get_shared_dir(spark)}/*/rdd-*"
    paths_before = set(files.matching(spark, pattern))
    df = checkpoint(spark.range(10))
    assert set(files.matching(spark, pattern)) - paths_before
    assert not df.storageLevel.useMemory and not df.storageLevel.useDisk
