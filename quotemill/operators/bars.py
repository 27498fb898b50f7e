"""Clean and deduplicate landed rows into one typed bar per ticker and date."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, max_by

from quotemill.functions.days import to_day
from quotemill.functions.series import log_ratio, lag_value, relative_change
from quotemill.functions.values import (
    is_not_null_or_nan,
    number,
    positive_or_null,
    whole_number,
)
from quotemill.operators.ranking import first_per_group
from quotemill.schemas import BAR_COLUMNS, PRICE_COLUMNS

BAR_KEY = ("ticker", "date")
MAIN_SOURCE = "main"

# Keep the most recently ingested duplicate; the other columns break ties, descending, nulls last.
DEDUP_ORDER = (
    "ingestion_date",
    "close",
    "volume",
    "open",
    "high",
    "low",
    "asset_class",
)
# Tickers with more landed rows than this are skewed and get deduplicated before the ticker shuffle.
CROWDED_TICKER_ROWS = 100_000


def cast_bars(raw: DataFrame) -> DataFrame:
    """Cast date, prices and volume to their target types. Invalid values become null."""
    casts = {
        "date": to_day,
        **dict.fromkeys(PRICE_COLUMNS, number),
        "volume": whole_number,
    }
    return raw.withColumns(
        {name: casts[name](name) for name in raw.columns if name in casts}
    )


def drop_missing_close(raw: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN close, so deduplication never picks them over valid rows."""
    return raw.filter(is_not_null_or_nan("close"))


def drop_missing_date_or_close(raw: DataFrame) -> DataFrame:
    """Drop rows that lack a date or a close."""
    return drop_missing_close(raw).filter(col("date").isNotNull())


def find_skewed_tickers(raw: DataFrame) -> list[str]:
    """The tickers with very many rows: at most one for every ``CROWDED_TICKER_ROWS``."""
    skewed_counts = (
        raw.groupBy("ticker").count().filter(col("count") > CROWDED_TICKER_ROWS)
    )
    return [ticker for ticker, _ in skewed_counts.collect() if ticker is not None]


def deduplicate_bars(
    bars: DataFrame,
    precedence: Sequence[str] = DEDUP_ORDER,
    crowded: Collection[str] | None = None,
) -> DataFrame:
    """Keep one row per ticker and date, treating a null date as a distinct value.

    Rows are deduplicated map-side and then shuffled by ticker and date, so a hot ticker does not
    cause skew. If ``crowded`` is given (see :func:`find_skewed_tickers`), only those tickers and
    rows with a null ticker take that path. All other rows are shuffled just once, by ticker, and
    downstream per-ticker windows can reuse that partitioning.
    """
    order = [desc(name) for name in precedence]
    if crowded is not None:
        is_skewed = col("ticker").isNull() | col("ticker").isin(list(crowded))
        deduped_skewed = first_per_group(bars.filter(is_skewed), BAR_KEY, order)
        bars = bars.filter(~is_skewed).union(deduped_skewed).repartition("ticker")
    return first_per_group(bars, BAR_KEY, order)


def clean_landed_bars(
    raw: DataFrame, crowded: Collection[str] | None = None
) -> DataFrame:
    """Return typed, deduplicated bars that have a close, including their ``ingestion_date``."""
    typed_bars = cast_bars(drop_missing_close(raw)).select(
        *BAR_COLUMNS, "ingestion_date"
    )
    return deduplicate_bars(typed_bars, crowded=crowded)


def fill_gaps_from_feeds(
    raw: DataFrame, feed_bars: DataFrame | None, crowded: Collection[str] | None = None
) -> DataFrame:
    """Like :func:`clean_landed_bars`, but fill gaps and add ``source`` if given ``feed_bars``.

    Feed bars are ranked by latest delivery, then by highest line ID. Their ``ingestion_date`` is
    left null so that any landed row takes precedence, including one that is merged in later.
    ``crowded`` describes only the landed rows, so it is ignored when ``feed_bars`` is given.
    """
    if feed_bars is None:
        return clean_landed_bars(raw, crowded)
    main_df = cast_bars(drop_missing_close(raw)).select(
        *BAR_COLUMNS, "ingestion_date", lit(MAIN_SOURCE).alias("source")
    )
    renames = {"load_kind": "source", "ingestion_date": "delivered_on"}
    feed_df = cast_bars(feed_bars).select(*BAR_COLUMNS, *renames, "line_id")
    combined_df = main_df.unionByName(
        feed_df.withColumnsRenamed(renames), allowMissingColumns=True
    )
    precedence = ["ingestion_date", "delivered_on", "line_id", *DEDUP_ORDER[1:]]
    return deduplicate_bars(combined_df, precedence).drop("delivered_on", "line_id")


def append_source_column(columns: Sequence[str], bars: DataFrame) -> list[str]:
    """Return ``columns``, with ``source`` appended if ``bars`` has that column."""
    return [*columns, "source"] if "source" in bars.columns else list(columns)


def clean_prices(raw: DataFrame) -> DataFrame:
    """Return typed bars that have a close, unique on ticker and date, without load metadata."""
    return clean_landed_bars(raw).select(*BAR_COLUMNS)


def daily_bars(raw: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated, dated bars as ``ticker``, ``date``, ``close`` and extra ``columns``.

    Tie-breakers that rank below all requested columns cannot affect the result and are pruned.
    """
    output_cols = ("close", *columns)
    precedence = DEDUP_ORDER[: max(DEDUP_ORDER.index(name) for name in output_cols) + 1]
    typed_bars = cast_bars(drop_missing_date_or_close(raw)).select(
        *BAR_KEY, *precedence
    )
    return deduplicate_bars(typed_bars, precedence).select(*BAR_KEY, *output_cols)


def filter_positive_close(bars: DataFrame) -> DataFrame:
    """Drop bars with a non-positive close, which unlike a missing one can survive deduplication."""
    return bars.filter(col("close") > 0)


def get_positive_daily_bars(raw: DataFrame, *columns: str) -> DataFrame:
    """Like :func:`daily_bars`, but drop bars whose close is not positive after deduplication."""
    return filter_positive_close(daily_bars(raw, *columns))


def filter_period_with_prior_close(
    bars: DataFrame, start: date, end: date
) -> DataFrame:
    """Return bars from ``start`` to ``end`` inclusive, plus each ticker's last prior close.

    That is enough to compute the period's returns. Older history is aggregated to avoid a sort.
    """
    prior_closes = (
        bars.filter(col("date") < start)
        .groupBy("ticker")
        .agg(F.max("date").alias("date"), max_by("close", "date").alias("close"))
    )
    period_bars = bars.filter(col("date").between(start, end))
    return period_bars.unionByName(prior_closes, allowMissingColumns=True)


def with_returns(bars: DataFrame) -> DataFrame:
    """Add ``previous_close`` and the simple ``daily_return``, which is null after a zero close."""
    return bars.withColumn("previous_close", lag_value("close")).withColumn(
        "daily_return", relative_change("close", "previous_close")
    )


def with_log_returns(bars: DataFrame) -> DataFrame:
    """Add ``previous_close`` and ``log_return`` to bars with positive closes."""
    return bars.withColumn("previous_close", lag_value("close")).withColumn(
        "log_return", log_ratio("close", "previous_close")
    )


def compute_log_returns(bars: DataFrame) -> DataFrame:
    """Like :func:`with_log_returns`, but drop each ticker's first bar, which has no return."""
    return with_log_returns(bars).filter(col("log_return").isNotNull())


def turnover() -> Column:
    """Return a bar's traded value (close times volume), or null if the volume is not positive."""
    return col("close") * positive_or_null("volume")
