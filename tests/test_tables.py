"""Test that stored tables survive failed writes and missing catalog entries."""

import pytest
from pyspark.sql.functions import assert_true, col, lit

from tests.builders import collect_sorted_rows


def test_new_version_can_be_derived_from_current_version(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(2))
    for _ in range(3):
        table.replace(table.read().withColumn("id", col("id") + 10))
    assert collect_sorted_rows(spark.table(table.name)) == [(30,), (31,)]


def test_failed_write_preserves_existing_data(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(1))
    table.replace(spark.range(2))
    failing_df = spark.range(9).filter(
        assert_true(col("id") < 8, "made to fail").isNull()
    )
    with pytest.raises(Exception, match="made to fail"):
        table.replace(failing_df)
    assert spark.table(table.name).count() == table.read().count() == 2


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_table_is_readable_without_catalog_entry(spark, warehouse, file_format):
    table = warehouse.table("numbers", file_format)
    for num_rows in (1, 2):
        table.replace(spark.range(num_rows).withColumn("part", lit(5)), ["part"])
    spark.sql(f"DROP TABLE {table.name}")
    assert collect_sorted_rows(warehouse.table("numbers", file_format).read()) == [
        (0, 5),
        (1, 5),
    ]


def test_replace_allows_schema_changes(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(1))
    table.replace(spark.range(1).withColumn("label", lit("zero")))
    assert collect_sorted_rows(spark.table(table.name)) == [(0, "zero")]


def test_replace_partitions_overwrites_only_partitions_in_input(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace_partitions(spark.range(0).withColumn("part", lit(0)), ["part"])
    assert table.read().isEmpty()
    table.replace_partitions(
        spark.range(4).selectExpr("id", "int(id % 2) AS part"), ["part"]
    )
    table.replace_partitions(spark.range(7, 8).withColumn("part", lit(1)), ["part"])
    assert collect_sorted_rows(table.read()) == [(0, 0), (2, 0), (7, 1)]


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError, match="numbers"):
        warehouse.table("numbers").read()
