from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from quotemill.functions import days, tickers, values
from tests.builders import NAN, make_df

CASES = [
    (
        values.whole_number,
        "double",
        [1.9, -1.9, NAN, 1e30, 5e10],
        [1, -1, None, None, 5 * 10**10],
    ),
    (values.whole_number, "double", [2.0**63, -(2.0**63)], [None, -(2**63)]),
    (values.whole_number, "string", ["1.9", "many"], [1, None]),
    (values.number, "string", ["2.5", "NaN", "x"], [2.5, None, None]),
    (values.parse_decimal, "string", ["-1.5e2", ".5", "5."], [-150.0, 0.5, 5.0]),
    (
        values.parse_decimal,
        "string",
        ["1e999", "1,0", " 1", "1\n", "1f", ""],
        [None] * 6,
    ),
    (
        values.round_price,
        "double",
        [0.123456, 0.00004, -0.00015],
        [0.1235, 0.0, -0.0002],
    ),
    (days.to_day, "string", ["2024-01-02 23:59:59", "x"], [date(2024, 1, 2), None]),
    (
        days.parse_iso_day,
        "string",
        ["2024-02-29T1", "2023-02-29"],
        [date(2024, 2, 29), None],
    ),
    (days.weekday_name, "date", [date(2024, 1, 1), None], ["Monday", None]),
    (
        lambda day: days.format_iso_date(days.lookback_start(day, 3)),
        "date",
        [date(2024, 3, 2)],
        ["2024-02-28"],
    ),
    (
        # This timestamp falls in a daylight saving time gap in the session time zone.
        lambda timestamp: days.floor_minutes(timestamp, 30),
        "timestamp_ntz",
        [datetime(2026, 3, 8, 2, 59, 59)],
        [datetime(2026, 3, 8, 2, 30)],
    ),
    (
        tickers.ticker_short,
        "string",
        ["A-B-C", "D.DE", "-X", None],
        ["A", "D.DE", "", None],
    ),
    (tickers.home_market, "string", ["D.DE", "D.AS", "d.de"], ["DE", "AS", "US"]),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function, input_type, inputs, expected", CASES)
def test_scalar_functions_return_expected_values(
    spark, set_conf, ansi, function, input_type, inputs, expected
):
    set_conf("spark.sql.ansi.enabled", ansi)
    df = make_df(spark, f"value {input_type}", [{"value": value} for value in inputs])
    assert df.select(function(col("value"))).toArrow()[0].to_pylist() == expected
