"""Check that the smaller side of a join is broadcast only within the row and byte limits."""

import pytest
from pyspark.sql.functions import length, lit

from quotemill.operators import joins
from tests.builders import make_df, collect_sorted_rows
from tests.probes import get_final_plan


def test_total_bytes_includes_strings_and_nested_values(spark):
    schema = "n int, name string, steps array<struct<tags: array<binary>>>, notes map<string, int>"
    populated_record = {
        "n": 1,
        "name": "é",
        "steps": [{"tags": [b"abc", None]}],
        "notes": [("k", 1)],
    }
    df = make_df(spark, schema, [populated_record, {}])
    expected = 8 + (8 + 2) + (3 * 8 + (8 + 3) + 8) + (2 * 8 + (8 + 1) + 8)
    assert collect_sorted_rows(df.groupBy("n").agg(joins.total_bytes(df))) == [
        (None, 32),
        (1, expected),
    ]
    assert collect_sorted_rows(df.limit(0).agg(joins.total_bytes(df))) == [(0,)]


@pytest.mark.parametrize("width, is_broadcast", [(10, True), (10_000, False)])
def test_lookup_table_is_broadcast_only_within_byte_limit(
    spark, set_conf, monkeypatch, width, is_broadcast
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "BROADCAST_BYTE_LIMIT", 20_000)
    lookup_df = joins.prepare_lookup_table(
        spark.range(3).withColumn("name", lit("x" * width))
    )
    joined_df = (
        spark.range(5).join(lookup_df, "id", "left").select("id", length("name"))
    )
    assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == is_broadcast
    assert collect_sorted_rows(joined_df) == [
        (n, width if n < 3 else None) for n in range(5)
    ]
