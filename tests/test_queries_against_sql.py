"""Each query with a SQL equivalent returns the same rows as that SQL run in DuckDB."""

import pytest

from quotemill.equivalent_sql import equivalent_sql
from quotemill.operators.indicators import build_facts
from quotemill.registry import get_all_queries
from quotemill.session import checkpoint
from quotemill.sources.datasets import read_input_tables
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql

QUERIES_WITH_SQL = {
    name: query for name, query in get_all_queries().items() if equivalent_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_generated_data(spark, data_dir, name):
    assert_matches_sql(spark, data_dir, QUERIES_WITH_SQL[name])


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases(spark, odd_dir, name):
    assert_matches_sql(spark, odd_dir, QUERIES_WITH_SQL[name])


@pytest.mark.parametrize(
    "name",
    ["resample_bars", "rsi_and_atr", "top_movers", "stale_price_runs", "sector_index"],
)
def test_matches_sql_from_materialized_facts_without_raw_prices(spark, odd_dir, name):
    tables = read_input_tables(spark, odd_dir)
    tables["asset_prices"] = checkpoint(build_facts(tables.pop("raw_prices")))
    expected = run_sql(odd_dir, equivalent_sql(QUERIES_WITH_SQL[name]))
    assert_same_rows(QUERIES_WITH_SQL[name](spark, tables).toArrow(), expected)
