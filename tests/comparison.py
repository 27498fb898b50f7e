"""Compare a Spark query's result with its equivalent DuckDB SQL, ignoring row order."""

from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from quotemill.equivalent_sql import equivalent_sql
from quotemill.schemas import INPUT_TABLES

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-12

# These are differences of nearly equal prices, so their rounding error scales with the price.
_SCALE_COLUMNS = {
    "macd": "ema_26",
    "macd_signal": "ema_26",
    "lower_band": "middle_band",
}


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            if Path(data_dir, f"{name}.parquet").exists():
                connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-double columns, then by doubles cast to float32 to ignore rounding noise."""
    exact_keys = {
        name: table[name]
        for name in table.column_names
        if table[name].type != pa.float64()
    }
    approx_keys = {
        name: table[name].cast(pa.float32(), safe=False)
        for name in table.column_names
        if name not in exact_keys
    }
    keys = pa.table(exact_keys | approx_keys)
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, comparing doubles within a tolerance."""
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    actual = _sort_for_comparison(actual)
    expected = _sort_for_comparison(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        is_equal = pc.equal(left, right).fill_null(False).to_numpy()
        if left.type == pa.float64():
            a, b = left.to_numpy(), right.to_numpy()
            scale = np.abs(expected[_SCALE_COLUMNS.get(name, name)].to_numpy())
            is_equal |= np.abs(a - b) <= ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * scale
            is_equal |= (
                pc.and_(pc.is_nan(left), pc.is_nan(right)).fill_null(False).to_numpy()
            )
        mismatches = np.flatnonzero(
            ~(is_equal | pc.and_(left.is_null(), right.is_null()).to_numpy())
        )
        assert not len(mismatches), (
            f"{len(mismatches)} rows differ in {name}: {actual.take(mismatches[:2]).to_pylist()} "
            f"instead of {expected.take(mismatches[:2]).to_pylist()}"
        )


def assert_matches_sql(spark: SparkSession, data_dir: str, query: Callable) -> None:
    """Assert that the query returns the same rows as its equivalent SQL."""
    assert_same_rows(
        query(spark, data_dir).toArrow(), run_sql(data_dir, equivalent_sql(query))
    )
