"""Builders for small test tables. All symbols and prices are synthetic."""

from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.schemas import RAW_PRICES

NAN = float("nan")


def january(day):
    return date(2024, 1, day)


def make_arrow_table(schema, records):
    """Build an Arrow table from dicts, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(schema))
    )


def make_df(spark, schema, records):
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def write_parquet(path, schema, records):
    pq.write_table(make_arrow_table(schema, records), path)
    return str(path)


def landed(ticker, day, close, ingested=None, **more):
    """Build an incremental load record, by default for a crypto asset ingested the next day."""
    row = {"ticker": ticker, "date": day, "close": close}
    load_metadata = {
        "ingestion_date": ingested or day + timedelta(1),
        "load_kind": "incremental",
    }
    return row | load_metadata | {"asset_class": "crypto"} | more


def make_raw_df(spark, records):
    return make_df(spark, RAW_PRICES, records)


def make_bars_df(spark, closes, start=date(2024, 1, 1), **columns):
    """Build daily bars from a series of closing prices per ticker.

    Extra ``columns`` use the same format. A NaN close omits the bar for that day.
    """
    records = [
        {"ticker": ticker, "date": start + timedelta(offset), "close": float(close)}
        | {name: values[ticker][offset] for name, values in columns.items()}
        for ticker, series in closes.items()
        for offset, close in enumerate(series)
        if close == close
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records))


def collect_sorted_rows(df, *columns):
    """Collect rows as sorted tuples, with nulls first and doubles rounded to six decimals."""
    records = (df.select(*columns) if columns else df).toArrow().to_pylist()
    rounded = (
        tuple(
            round(value, 6) if isinstance(value, float) else value
            for value in record.values()
        )
        for record in records
    )
    return sorted(
        rounded, key=lambda row: [(value is not None, value) for value in row]
    )
