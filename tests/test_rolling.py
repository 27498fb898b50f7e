"""Test that vectorized indicators match the window function implementation."""

import math
import random
from datetime import date, timedelta

import pytest

from quotemill.operators.indicators import with_indicators
from quotemill.operators.rolling import with_indicators_vectorized
from quotemill.session import create_local_df
from tests.probes import get_final_plan

BARS_SCHEMA = "ticker string, date date, close double"


def collect_exact_rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("batch_rows", [1, 17, 10_000])
def test_vectorized_indicators_match_window_functions_exactly(
    spark, set_conf, batch_rows
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    rng = random.Random(1)
    closes_by_ticker = {
        None: [rng.uniform(1, 9) for _ in range(70)],
        "": [3.0],
        "FLAT": [0.1] * 40,
        "WALK": [rng.lognormvariate(0, 3) for _ in range(100)],
        "ZERO": [rng.choice([0.0, -0.0, -2.5, 7.0]) for _ in range(80)],
        "HUGE": [
            1.0,
            1e308,
            1e308,
            math.inf,
            -math.inf,
            5e-324,
            *map(float, range(1, 50)),
        ],
    }
    records = [
        (ticker, date(2025, 1, 1) + timedelta(offset) if offset else None, close)
        for ticker, closes in closes_by_ticker.items()
        for offset, close in enumerate(closes)
    ]
    rng.shuffle(records)
    bars_df = create_local_df(spark, records, BARS_SCHEMA)
    assert collect_exact_rows(
        with_indicators_vectorized(bars_df)
    ) == collect_exact_rows(with_indicators(bars_df))


def test_empty_input_returns_no_rows(spark):
    assert (
        with_indicators_vectorized(create_local_df(spark, [], BARS_SCHEMA)).collect()
        == []
    )


def test_input_partitioned_by_ticker_is_not_reshuffled(spark):
    bars_df = create_local_df(
        spark, [("A", date(2025, 1, 1), 1.0)], BARS_SCHEMA
    ).repartition("ticker")
    assert (
        get_final_plan(with_indicators_vectorized(bars_df.distinct())).count("Exchange")
        == 1
    )
