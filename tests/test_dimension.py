"""Tests for seeding the dimension table from CSV and merging edits into it."""

import pytest
from pyspark.sql.functions import col, month

from quotemill.equivalent_sql import equivalent_sql
from quotemill.plans.dimension import merge_edits, seed_dimension
from quotemill.plans.queries import merge_ref_assets
from quotemill.schemas import DIMENSION_COLUMNS, REF_ASSETS
from quotemill.sources.datasets import read_table
from quotemill.sources.dimension_csv import write_dimension_csv
from tests.builders import make_df, collect_sorted_rows
from tests.comparison import assert_same_rows, run_sql

HEADER = ",".join(DIMENSION_COLUMNS)

EDGE_CASE_NAMES = [
    'a, "b"',
    '"',
    '""',
    '"quoted"',
    "back\\slash\\",
    '\\"',
    "  padded  ",
    " ",
    "line\nbreak",
    "carriage\r\nreturn\r",
    "\n",
    "#comment",
    "null",
    "Ünï ✓ 𝔸",
    "ticker",
    "long" * 5_000,
]


def test_csv_round_trip_preserves_edge_case_values(spark, warehouse, tmp_path):
    records = [dict.fromkeys(DIMENSION_COLUMNS, name) for name in EDGE_CASE_NAMES]
    records += [{}, {}, {name: name for name in DIMENSION_COLUMNS}]
    csv_dir = str(tmp_path / "csv")
    table = warehouse.table("dimension")
    write_dimension_csv(make_df(spark, REF_ASSETS, [*records, {"sector": ""}]), csv_dir)
    for _ in range(2):
        seed_dimension(csv_dir, table)
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            make_df(spark, REF_ASSETS, [*records, {}])
        )


def test_loads_csv_with_crlf_line_endings(warehouse, tmp_path):
    csv_path = tmp_path / "assets.csv"
    table = warehouse.table("dimension")
    csv_path.write_bytes(f'{HEADER}\r\nA,"B, C",,,,,low\r\n'.encode())
    seed_dimension(str(csv_path), table)
    assert collect_sorted_rows(table.read()) == [
        ("A", "B, C", None, None, None, None, "low")
    ]


@pytest.mark.parametrize(
    "broken", [f"{HEADER}\nB,,,,,", f"{HEADER}\nB,,,,,,,", "a,b,c,d,e,f,g\nB,,,,,,"]
)
def test_malformed_csv_leaves_existing_table_unchanged(warehouse, tmp_path, broken):
    csv_path = tmp_path / "assets.csv"
    table = warehouse.table("dimension")
    csv_path.write_text(f"{HEADER}\nA,,,,,,")
    seed_dimension(str(csv_path), table)
    csv_path.write_text(broken)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        seed_dimension(str(csv_path), table)
    assert collect_sorted_rows(table.read(), "ticker") == [("A",)]


def test_merge_edits_handles_out_of_order_and_replayed_edits(spark, odd_dir, warehouse):
    table = warehouse.table("dimension")
    edits_df = read_table(spark, odd_dir, "ref_asset_edits")
    table.replace(read_table(spark, odd_dir, "ref_assets"))
    is_recent = month("edited_at") == 5
    for condition in (is_recent, ~is_recent, col("edit_type") == "upsert"):
        merge_edits(edits_df.filter(condition), table)
    assert_same_rows(
        table.read().toArrow(), run_sql(odd_dir, equivalent_sql(merge_ref_assets))
    )
