"""Snapshot tables with one row per ticker, upserted on every micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, desc, inline, struct

from quotemill.functions.series import trailing_bars_window
from quotemill.functions.values import number
from quotemill.operators.bars import BAR_KEY, daily_bars, drop_missing_date_or_close
from quotemill.operators.indicators import INDICATOR_LOOKBACK_BARS, with_indicators
from quotemill.operators.intraday import latest_version_order
from quotemill.operators.joins import prepare_lookup_table
from quotemill.operators.ranking import first_per_group, top_per_group
from quotemill.plans.ledger import Intake
from quotemill.schemas import INDICATOR_COLUMNS
from quotemill.sources.landing import Landing
from quotemill.sources.tables import Table
from quotemill.streaming.sinks import StreamRun

_PRICE_COLUMNS = ("ticker", "bar_id", "source", "bar_time", "close", "received_at")
_BAR_STATE_COLUMNS = ("date", "close", "ingestion_date")


def maintain_latest_prices(feed: DataFrame, board: Table, run: StreamRun) -> None:
    """Upsert each ticker's latest valid bar from any source. Late bars never replace newer ones."""

    def upsert(batch_df: DataFrame, _: int) -> None:
        candidates_df = (
            board.read().unionByName(batch_df) if board.exists() else batch_df
        )
        order_by = [desc("bar_time"), *latest_version_order()]
        board.replace(first_per_group(candidates_df, ["ticker"], order_by))

    valid_df = feed.filter(col("bar_time").isNotNull() & (number("close") > 0))
    run.process(valid_df.select(*_PRICE_COLUMNS), upsert)


def _compute_latest_indicators(versions_df: DataFrame) -> DataFrame:
    """Return each ticker's latest bar and indicators, with their input bars in ``recent_bars``."""
    bars_df = daily_bars(versions_df, "ingestion_date")
    recent_df = top_per_group(
        bars_df, ["ticker"], [desc("date")], INDICATOR_LOOKBACK_BARS + 1
    )
    recent_bars = collect_list(struct(*_BAR_STATE_COLUMNS)).over(
        trailing_bars_window(INDICATOR_LOOKBACK_BARS + 1)
    )
    return (
        with_indicators(recent_df)
        .withColumn("recent_bars", recent_bars)
        .filter(col("place") == 1)
        .select(*BAR_KEY, "close", *INDICATOR_COLUMNS, "recent_bars")
    )


def maintain_latest_indicators(landing: Landing, board: Table, run: StreamRun) -> None:
    """Maintain each ticker's latest indicators as loads arrive, in any order, or are removed.

    Each row stores the ticker's last 31 bars, so late or revised bars within that window are fully
    reflected. If any of those bars came from a removed load, the ticker is recomputed from its
    full history.
    """

    def select_valid_bars(raw_df: DataFrame) -> DataFrame:
        return drop_missing_date_or_close(raw_df).select("ticker", *_BAR_STATE_COLUMNS)

    def process_batch(new_files_df: DataFrame | None) -> None:
        intake = Intake.of(board, landing, arrived=new_files_df)
        if intake.is_first:
            board.replace(
                _compute_latest_indicators(select_valid_bars(intake.all_rows()))
            )
        elif intake.added or intake.lost:
            state_df = board.read().select("ticker", inline("recent_bars"))
            if intake.lost:
                is_removed = col("ingestion_date").isin(intake.lost_days)
                tickers_df = prepare_lookup_table(
                    state_df.filter(is_removed).select("ticker").distinct()
                )
                reloaded_df = select_valid_bars(intake.all_rows()).join(
                    tickers_df, "ticker", "left_semi"
                )
                state_df = state_df.join(tickers_df, "ticker", "left_anti").union(
                    reloaded_df
                )
            board.replace(
                _compute_latest_indicators(
                    state_df.union(select_valid_bars(intake.added_rows()))
                )
            )
        elif not intake.files_differ:
            return
        intake.record()

    run.follow(landing, process_batch)
