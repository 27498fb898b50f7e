"""Ingest provider data into the landing zone, writing one batch per load."""

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from quotemill.defaults import HISTORY_START, LOOKBACK_DAYS
from quotemill.operators import ingest
from quotemill.operators.joins import broadcast_if_small, total_bytes
from quotemill.schemas import HISTORICAL, INCREMENTAL
from quotemill.session import checkpoint
from quotemill.sources.landing import Batch, Landing
from quotemill.sources.panels import unpivot_panels
from quotemill.sources.provider import Provider

log = logging.getLogger(__name__)


class EmptyBatchError(ValueError):
    """Raised when no ticker has data, which suggests an outage rather than an inactive market."""


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load. ``skipped`` lists each skipped ticker and the reason."""

    locations: dict[Batch, str]
    rows_by_class: dict[str, int]
    skipped_by_reason: dict[str, int]
    skipped: DataFrame

    @property
    def batches(self) -> list[Batch]:
        return list(self.locations)

    @property
    def rows(self) -> int:
        return sum(self.rows_by_class.values())


def _log_report(report: LoadReport) -> None:
    if report.skipped_by_reason:
        log.warning(
            "Skipped tickers, all named in the journal: %s", report.skipped_by_reason
        )
    log.info("Landed %d rows, by class %s", report.rows, report.rows_by_class)
    for location in report.locations.values():
        log.info("Wrote %s", location)


def _screen_and_land(
    bars: DataFrame,
    universe: DataFrame,
    landing: Landing,
    load_kind: str,
    run_dates: Sequence[date],
    per: Sequence[str] = (),
) -> LoadReport:
    """Validate and journal each load's tickers, write the valid ones and return a report.

    The screening result has one row per ticker and load, and provides all counts before the batches
    are written. The journal is written first so that every batch has journal entries.
    """
    per = [*per, "ingestion_date"]
    screened = checkpoint(ingest.screen_loads(bars, universe, run_dates, per))
    landing.write_journal(ingest.build_journal_entries(screened, load_kind))
    stats = screened.groupBy("ingestion_date", "reason", "asset_class").agg(
        count("*"), F.sum("provider_rows"), total_bytes(screened)
    )
    batch_dates = set()
    rows_by_class = Counter()
    tickers_by_reason = Counter()
    valid_bytes = 0
    for day, reason, asset_class, n_tickers, rows, n_bytes in stats.collect():
        tickers_by_reason[reason] += n_tickers
        if reason is None:
            batch_dates.add(day)
            rows_by_class[asset_class] += rows
            valid_bytes += n_bytes
    valid_count = tickers_by_reason.pop(None, 0)

    if valid_count:
        valid_tickers = broadcast_if_small(
            ingest.kept(screened), valid_count, valid_bytes
        )
        rows = ingest.build_landing_rows(bars, valid_tickers, load_kind, per)
        if load_kind == INCREMENTAL:
            # A daily batch is a small fraction of its input, so rebalance to avoid many tiny files.
            rows = rows.hint("rebalance", "ingestion_date")
        landing.write(rows)

    batches = [Batch(day, load_kind) for day in sorted(batch_dates)]
    report = LoadReport(
        {batch: landing.location(batch) for batch in batches},
        dict(rows_by_class),
        dict(tickers_by_reason),
        ingest.skipped(screened),
    )
    _log_report(report)
    return report


def _require_rows(report: LoadReport) -> LoadReport:
    if not report.rows:
        raise EmptyBatchError(
            f"No ticker has data. Skipped: {report.skipped_by_reason}"
        )
    return report


def _load_range(
    provider: Provider,
    landing: Landing,
    start_date: date,
    run_date: date,
    load_kind: str,
) -> LoadReport:
    bars = ingest.prepare_adjusted_bars(provider.bars(), start_date, run_date)
    batch = ingest.tag_ingestion_date(bars, run_date)
    return _require_rows(
        _screen_and_land(batch, provider.universe(), landing, load_kind, [run_date])
    )


def backfill(
    provider: Provider,
    landing: Landing,
    run_date: date,
    start_date: date = HISTORY_START,
) -> LoadReport:
    """Load all bars from ``start_date`` (inclusive) to ``run_date`` (exclusive)."""
    return _load_range(provider, landing, start_date, run_date, HISTORICAL)


def daily_load(
    provider: Provider,
    landing: Landing,
    run_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> LoadReport:
    """Load the lookback window before ``run_date``. Loads overlap to capture late-arriving bars."""
    start_date = run_date - timedelta(lookback_days)
    return _load_range(provider, landing, start_date, run_date, INCREMENTAL)


def load_panels(lines: DataFrame, universe: DataFrame, landing: Landing) -> LoadReport:
    """Load wide-format files as one batch per delivery date, validating tickers per file."""
    adjusted = ingest.adjust_prices(unpivot_panels(lines), applies=col("has_adj_close"))
    bars = checkpoint(adjusted.withColumnRenamed("delivered_on", "ingestion_date"))
    dates = [day for (day,) in lines.select("delivered_on").distinct().collect()]
    return _require_rows(
        _screen_and_land(bars, universe, landing, INCREMENTAL, dates, per=["file_id"])
    )


def find_missed_load_days(
    landing: Landing, start_date: date, end_date: date
) -> list[date]:
    """Return the dates in the inclusive range that have no daily batch."""
    loads = landing.read().filter(
        (col("load_kind") == INCREMENTAL)
        & col("ingestion_date").between(start_date, end_date)
    )
    landed = {day for (day,) in loads.select("ingestion_date").distinct().collect()}
    expected = (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [day for day in expected if day not in landed]


def catch_up(
    provider: Provider,
    landing: Landing,
    start_date: date,
    end_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> list[Batch]:
    """Run all missed daily loads from a single read of the provider data.

    Later price adjustments are reversed, as if each load had run on its scheduled date. A missed
    date with no data is journaled and logged, and remains missing. Returns the new batches.
    """
    missed = find_missed_load_days(landing, start_date, end_date)
    log.info("Missed daily loads: %s", [str(day) for day in missed])
    if not missed:
        return []
    raw_bars = provider.bars()
    bars = ingest.prepare_adjusted_bars(
        raw_bars, missed[0] - timedelta(lookback_days), missed[-1]
    )
    loads = ingest.tag_daily_loads(bars, missed, lookback_days)
    as_of_bars = ingest.undo_later_adjustments(loads, raw_bars, missed)
    report = _screen_and_land(
        as_of_bars, provider.universe(), landing, INCREMENTAL, missed
    )
    for day in missed:
        if Batch(day, INCREMENTAL) not in report.locations:
            log.warning("The provider has no data for the missed load of %s", day)
    return report.batches


def run_due_loads(
    provider: Provider, landing: Landing, start_date: date, run_date: date
) -> None:
    """Run the backfill, daily load and catch-up. An empty load does not block the others."""
    for load in (backfill, daily_load):
        try:
            load(provider, landing, run_date)
        except EmptyBatchError as exc:
            log.warning("The %s of %s landed nothing. %s", load.__name__, run_date, exc)
    catch_up(provider, landing, start_date, run_date - timedelta(1))
