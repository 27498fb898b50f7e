"""Column expressions for parsing and normalizing ticker symbols."""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, trim, upper, when

from quotemill.functions.values import as_column, null_if_empty


def ticker_short(ticker: Column | str) -> Column:
    """Return the part before the first ``-``: ``ABC-USD`` gives ``ABC``; ``ABC.DE`` is as is."""
    return substring_index(ticker, "-", 1)


def home_market(ticker: Column | str) -> Column:
    """Return the market whose holiday calendar applies to the ticker: ``DE``, ``AS`` or ``US``."""
    ticker = as_column(ticker)
    return (
        when(ticker.endswith(".DE"), "DE")
        .when(ticker.endswith(".AS"), "AS")
        .otherwise("US")
    )


def parse_ticker(symbol: Column | str) -> Column:
    """Trim and uppercase a raw symbol, returning null if the result is empty."""
    return null_if_empty(upper(trim(symbol)))
