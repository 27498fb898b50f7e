"""Transform provider data into landing batch rows."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    struct,
    try_divide,
    when,
)

from quotemill.functions.days import lookback_start, to_day
from quotemill.functions.values import number, zero_if_null
from quotemill.schemas import ASSET_CLASSES, PRICE_COLUMNS, RAW_COLUMNS, VALUE_COLUMNS
from quotemill.session import checkpoint

_DATE_COLUMNS = ("date", "ingestion_date")
_NUMERIC_COLUMNS = (*VALUE_COLUMNS, "adj_close")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lowercase the column names and replace spaces with underscores."""
    return df.toDF(*(name.lower().replace(" ", "_") for name in df.columns))


def coerce_landing_types(bars: DataFrame) -> DataFrame:
    """Truncate dates to days and cast values to double, so every batch has the same types."""
    date_casts = {name: to_day(name) for name in _DATE_COLUMNS if name in bars.columns}
    numeric_casts = {
        name: number(name) for name in _NUMERIC_COLUMNS if name in bars.columns
    }
    return bars.withColumns(date_casts | numeric_casts)


def filter_date_range(bars: DataFrame, start: date, end: date) -> DataFrame:
    """Keep bars from ``start`` up to ``end``, which is excluded because that day is incomplete."""
    return bars.filter((to_day("date") >= start) & (to_day("date") < end))


def adjust_prices(bars: DataFrame, applies: Column | None = None) -> DataFrame:
    """Rescale prices to ``adj_close``, which replaces ``close``. Volume is unchanged.

    Open, high and low become null if the adjustment ratio is undefined. Input with no ``adj_close``
    column and rows where ``applies`` is false are treated as already adjusted.
    """
    if "adj_close" not in bars.columns:
        return bars
    ratio = try_divide("adj_close", "close")
    adjusted = {name: col(name) * ratio for name in ("open", "high", "low")}
    adjusted["close"] = col("adj_close")
    if applies is not None:
        adjusted = {
            name: when(applies, price).otherwise(col(name))
            for name, price in adjusted.items()
        }
    return bars.withColumns(adjusted).drop("adj_close")


def prepare_adjusted_bars(provider_df: DataFrame, start: date, end: date) -> DataFrame:
    """Return typed, adjusted bars for a date range from long-format provider data."""
    filtered_df = filter_date_range(normalize_column_names(provider_df), start, end)
    return adjust_prices(coerce_landing_types(filtered_df))


def tag_ingestion_date(bars: DataFrame, run_date: date) -> DataFrame:
    """Set ``ingestion_date`` to ``run_date`` on every bar."""
    return bars.withColumn("ingestion_date", lit(run_date))


def tag_daily_loads(
    bars: DataFrame, run_dates: Sequence[date], lookback_days: int
) -> DataFrame:
    """Explode each bar into one row per run date whose lookback window includes it."""
    matching_runs = F.filter(
        lit(list(run_dates)),
        lambda run: (col("date") >= lookback_start(run, lookback_days))
        & (col("date") < run),
    )
    return bars.withColumn("ingestion_date", explode(matching_runs))


def undo_later_adjustments(
    loads: DataFrame, provider_df: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Restore adjusted bars to their point-in-time price scale for each of the past ``run_dates``.

    The ratio of adjusted to unadjusted close in a ticker's last row before a run date captures
    exactly the later adjustments. Each row is aggregated only into the first run date after it.
    """
    provider_df = normalize_column_names(provider_df)
    if "adj_close" not in provider_df.columns:
        return loads
    close = number("close")
    adj_close = number("adj_close")
    next_run = get(
        F.filter(lit(sorted(run_dates)), lambda run: to_day("date") < run), 0
    )
    latest = F.max(struct("date", (adj_close / close).alias("ratio")))
    ratios = (
        provider_df.filter(
            (close > 0) & (adj_close > 0) & (to_day("date") < max(run_dates))
        )
        .groupBy("ticker", next_run.alias("run"))
        .agg(latest["ratio"].alias("ratio"))
        .groupBy("ticker")
        .agg(collect_list(struct("run", "ratio")).alias("ratios"))
    )
    prior_ratios = F.filter(
        "ratios", lambda entry: entry["run"] <= col("ingestion_date")
    )
    ratio = coalesce(array_max(prior_ratios)["ratio"], lit(1.0))
    return (
        loads.join(checkpoint(ratios), "ticker", "left")
        .withColumns({name: col(name) / ratio for name in PRICE_COLUMNS})
        .drop("ratios")
    )


def resolve_asset_class(asset_class: Column) -> Column:
    """Return an aggregate that picks the symbol's class listed last in ``ASSET_CLASSES``."""
    classes = lit(list(ASSET_CLASSES))
    return get(classes, F.max(array_position(classes, asset_class)).cast("int") - 1)


def get_ticker_classes(universe: DataFrame) -> DataFrame:
    """Return one ``asset_class`` per ``ticker`` in the universe."""
    return universe.groupBy("ticker").agg(
        resolve_asset_class(col("asset_class")).alias("asset_class")
    )


def has_value() -> Column:
    """Return true if any of a bar's prices or its volume is non-null."""
    return coalesce(*VALUE_COLUMNS).isNotNull()


def screen_tickers(
    bars: DataFrame, universe: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Determine whether to ingest each ticker in the universe or the provider data.

    ``reason`` is null for accepted tickers, otherwise ``absent``, ``empty`` or ``unclassified``.
    Tickers are screened separately within each ``group_cols`` group, such as a file or a load.
    """
    return _screen_against_universe(bars, get_ticker_classes(universe), group_cols)


def screen_loads(
    bars: DataFrame,
    universe: DataFrame,
    run_dates: Sequence[date],
    group_cols: Sequence[str],
) -> DataFrame:
    """Like :func:`screen_tickers`, but report absent tickers separately for each run date."""
    run_date = explode(lit(list(run_dates)).cast("array<date>"))
    return _screen_against_universe(
        bars,
        get_ticker_classes(universe).withColumn("ingestion_date", run_date),
        group_cols,
    )


def build_journal_entries(screened: DataFrame, load_kind: str) -> DataFrame:
    """Return one ``outcome`` per load and ticker: ``landed`` if it was accepted from any file."""
    outcome = when(bool_or(col("reason").isNull()), "landed").otherwise(F.max("reason"))
    return screened.groupBy(
        lit(load_kind).alias("load_kind"), "ingestion_date", "ticker"
    ).agg(
        outcome.alias("outcome"),
        F.max("asset_class").alias("asset_class"),
        F.sum("provider_rows").alias("provider_rows"),
    )


def _screen_against_universe(
    bars: DataFrame, expected_tickers: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    provider_stats = bars.groupBy(*group_cols, "ticker").agg(
        count("*").alias("provider_rows"), bool_or(has_value()).alias("has_value")
    )
    reason = (
        when(col("provider_rows").isNull(), "absent")
        .when(~col("has_value"), "empty")
        .when(col("asset_class").isNull(), "unclassified")
    )
    join_keys = [name for name in expected_tickers.columns if name != "asset_class"]
    return provider_stats.join(expected_tickers, join_keys, "full").select(
        *group_cols,
        "ticker",
        reason.alias("reason"),
        "asset_class",
        zero_if_null("provider_rows").alias("provider_rows"),
    )


def skipped(screened: DataFrame) -> DataFrame:
    """Return the tickers that failed screening."""
    return screened.filter(col("reason").isNotNull())


def kept(screened: DataFrame) -> DataFrame:
    """Return the tickers that passed screening."""
    return screened.filter(col("reason").isNull())


def join_asset_class(
    bars: DataFrame, ticker_classes: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``asset_class`` from a lookup table with one row per ticker, dropping unmatched bars."""
    join_keys = [*group_cols, "ticker"]
    return bars.join(ticker_classes.select(*join_keys, "asset_class"), join_keys)


def build_landing_rows(
    bars: DataFrame,
    accepted_tickers: DataFrame,
    load_kind: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the accepted tickers' rows in the landing schema, keeping empty and duplicate rows."""
    classified_bars = join_asset_class(bars, accepted_tickers, group_cols)
    return classified_bars.withColumn("load_kind", lit(load_kind)).select(*RAW_COLUMNS)


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union feeds by column name, labelling each in ``feed``. Missing columns become null."""
    typed_feeds = (
        coerce_landing_types(normalize_column_names(df)).withColumn("feed", lit(name))
        for name, df in feeds.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), typed_feeds
    )
