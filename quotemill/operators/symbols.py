"""Apply corporate actions (symbol renames and splits) to price histories."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    date_add,
    desc,
    greatest,
    ifnull,
    lit,
    sort_array,
    struct,
    try_divide,
)

from quotemill.functions.series import lag_value, relative_change
from quotemill.functions.values import number
from quotemill.operators.bars import drop_missing_date_or_close
from quotemill.operators.graph import resolve_roots
from quotemill.operators.joins import prepare_lookup_table
from quotemill.operators.ranking import first_per_group


def build_symbol_chains(actions: DataFrame) -> DataFrame:
    """Follow rename chains to map each former symbol to its current one, flagging cycles."""
    renames = actions.filter(col("action_type") == "rename").dropna(
        subset=["ex_date", "new_ticker"]
    )
    latest_renames = first_per_group(
        renames, ["ticker"], [desc("ex_date"), desc("action_id")]
    )
    roots = resolve_roots(
        latest_renames.select(
            col("ticker").alias("node"), col("new_ticker").alias("target")
        )
    )
    return roots.select(
        col("node").alias("ticker"),
        col("root").alias("current_ticker"),
        "hops",
        col("root").isNull().alias("circular"),
    )


def stitch_symbol_history(raw_prices: DataFrame, chains: DataFrame) -> DataFrame:
    """Build one price series per current symbol.

    Where symbols overlap on a date, the one with the fewest hops to the current symbol takes
    precedence. A single ranking both picks the symbol and deduplicates bars, so one shuffle suffices.
    """
    candidate_bars = (
        drop_missing_date_or_close(raw_prices)
        .join(prepare_lookup_table(chains), "ticker", "left")
        .withColumn("current_ticker", coalesce("current_ticker", "ticker"))
    )
    order_by = [
        asc_nulls_first("hops"),
        "ticker",
        desc("ingestion_date"),
        desc("close"),
    ]
    return first_per_group(candidate_bars, ["current_ticker", "date"], order_by).select(
        "current_ticker",
        "date",
        col("ticker").alias("source_ticker"),
        "close",
        relative_change("close", lag_value("close", "current_ticker")).alias(
            "daily_return"
        ),
    )


def get_valid_corporate_actions(
    actions: DataFrame, action_type: str, cutoff_date: date
) -> DataFrame:
    """Return the splits or dividends with an ex-date before ``cutoff_date``.

    Keeps the latest record per ticker and ex-date, and only if its amount is a positive number.
    """
    matching_actions = actions.filter(
        (col("action_type") == action_type) & (col("ex_date") < cutoff_date)
    )
    latest_actions = first_per_group(
        matching_actions, ["ticker", "ex_date"], [desc("action_id")]
    )
    return latest_actions.filter(number("amount") > 0).select(
        "ticker", "ex_date", "amount"
    )


def first_unadjusted_ex_date() -> Column:
    """Return the earliest ex-date after a bar's date that it was not adjusted for at ingestion."""
    return greatest(date_add("date", 1), "ingestion_date")


def with_split_factor(df: DataFrame, splits: DataFrame, since: Column) -> DataFrame:
    """Add ``split_factor``: the cumulative ratio of splits with an ex-date on or after ``since``."""
    splits_by_ticker = splits.groupBy("ticker").agg(
        sort_array(collect_list(struct("ex_date", "amount"))).alias("splits")
    )
    applicable_splits = F.filter("splits", lambda split: split.ex_date >= since)
    factor = aggregate(
        applicable_splits, lit(1.0), lambda acc, split: acc * split.amount
    )
    return df.join(splits_by_ticker, "ticker", "left").select(
        *df.columns, ifnull(factor, lit(1.0)).alias("split_factor")
    )


def adjust_closes_for_splits(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Divide each close by the cumulative ratio of the splits since it was ingested."""
    adjusted_close = col("repaired_close")
    return (
        with_split_factor(bars, splits, first_unadjusted_ex_date())
        .drop("ingestion_date")
        .withColumn("repaired_close", try_divide("close", "split_factor"))
        .withColumn(
            "repaired_return",
            relative_change(adjusted_close, lag_value(adjusted_close)),
        )
    )
