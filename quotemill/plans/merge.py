"""Incrementally merge new loads into a fact table instead of rebuilding its full history."""

import logging
import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    isnull,
    lag,
    lit,
    when,
)

from quotemill.operators.bars import (
    BAR_KEY,
    MAIN_SOURCE,
    DEDUP_ORDER,
    append_source_column,
    fill_gaps_from_feeds,
    find_skewed_tickers,
    clean_landed_bars,
    deduplicate_bars,
)
from quotemill.operators.indicators import INDICATOR_LOOKBACK_BARS, is_affected_by
from quotemill.operators.joins import (
    broadcast_if_small,
    filter_by_keys,
    is_broadcastable,
    prepare_lookup_table,
    total_bytes,
)
from quotemill.operators.ranking import first_per_group
from quotemill.operators.rolling import with_indicators_vectorized
from quotemill.plans.fact_table import FactTable, day_number, period
from quotemill.plans.ledger import Intake, get_ledger_table
from quotemill.schemas import BAR_COLUMNS, FACT_COLUMNS
from quotemill.session import checkpoint, checkpoint_with_metrics
from quotemill.sources.landing import Batch, Landing

log = logging.getLogger(__name__)

# Compact the change log into the base table once it exceeds this fraction of the base row count.
COMPACTION_THRESHOLD = 0.2
# By default, a new table gets one bucket per this many bytes of landed data. After a merge, a
# single task reads and sorts a whole bucket, so this limits each to about a million rows.
BYTES_PER_BUCKET = 32 << 20
MAX_BUCKETS = 50_000

_CANDIDATE_COLUMNS = (*BAR_COLUMNS, "ingestion_date")


def _to_storage_schema(facts: DataFrame) -> DataFrame:
    columns = append_source_column([*FACT_COLUMNS, "ingestion_date"], facts)
    return facts.select(*columns, day_number().alias("day"), period().alias("period"))


def _find_required_periods(row_counts: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each ``ticker`` and ``period`` that the incoming bars affect or depend on.

    ``row_counts`` gives a lower bound on the ``count`` of facts per ticker and period.
    """
    first_periods = incoming.groupBy("ticker").agg(
        F.min(period()).alias("first_period")
    )
    prior_count = when(col("period") < col("first_period"), col("count")).otherwise(0)
    window = Window.partitionBy("ticker").orderBy(desc("period"))
    running_count = F.sum(prior_count).over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        first_periods.join(row_counts, "ticker")
        .withColumn("gathered", coalesce(running_count, lit(0)))
        .filter(col("gathered") < INDICATOR_LOOKBACK_BARS)
        .select("ticker", "period")
        .distinct()
    )


def rows_of_keys(
    df: DataFrame, keys: DataFrame, n_keys: int, n_bytes: int
) -> DataFrame:
    """Semi-join ``df`` to ``keys`` on ticker and date, using null-safe equality.

    ``n_keys`` and ``n_bytes`` give the size of ``keys``. A key set too large to broadcast still has
    few tickers, so rows are prefiltered to each ticker's date range to avoid shuffling all history.
    """
    if not is_broadcastable(n_keys, n_bytes):
        date_ranges = keys.groupBy(col("ticker").alias("spanned")).agg(
            F.min("date").alias("first_day"), F.max("date").alias("last_day")
        )
        in_range = col("date").between(col("first_day"), col("last_day")) | isnull(
            "date"
        )
        join_condition = col("ticker").eqNullSafe(col("spanned")) & in_range
        df = df.join(prepare_lookup_table(date_ranges), join_condition, "left_semi")
    return filter_by_keys(df, broadcast_if_small(keys, n_keys, n_bytes), "left_semi")


def compute_fact_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return new and updated facts, plus the later facts whose indicators they affect.

    ``existing`` holds the facts surrounding the ``incoming`` bars. An incoming bar with a null
    close is a tombstone for a deleted fact.
    """
    columns = append_source_column(_CANDIDATE_COLUMNS, existing)
    if "source" not in incoming.columns:
        incoming = incoming.withColumn("source", lit(MAIN_SOURCE))
    candidates = (
        existing.select(*columns, lit(False).alias("is_new"))
        .union(incoming.select(*columns, lit(True).alias("is_new")))
        .repartition("ticker")
    )
    is_deleted = col("close").isNull()
    follows_delete = lag(is_deleted, 1, False).over(
        Window.partitionBy("ticker").orderBy("date")
    )
    bars = (
        first_per_group(
            candidates, BAR_KEY, [*(desc(name) for name in DEDUP_ORDER), "is_new"]
        )
        .withColumn("is_new", col("is_new") | follows_delete)
        .filter(~is_deleted)
        .withColumn("is_changed", is_affected_by(col("is_new")))
    )
    return (
        with_indicators_vectorized(bars.drop("is_new"))
        .filter("is_changed")
        .drop("is_changed")
    )


class MergedFacts:
    """Upserts landed loads into a fact table and tracks the merged loads in a ledger.

    Each fact stores its ``ingestion_date``, so files may arrive in any order, including additional
    files for a known load. A merge reads only the quarters its tickers need and writes only changed
    facts. If a load is withdrawn or overwritten, each of its facts reverts to the highest-priority
    remaining record or is deleted. A merge is committed only once it is recorded in the ledger, so
    an interrupted merge is safe to retry. Bars from secondary providers are kept until a load
    covers their date, and are restored if that load is withdrawn.
    """

    def __init__(
        self,
        landing: Landing,
        table: FactTable,
        fold_share: float = COMPACTION_THRESHOLD,
        buckets: int | None = None,
    ):
        self.landing = landing
        self.table = table
        self.fold_share = fold_share
        self.buckets = buckets

    def read(self) -> DataFrame:
        """Read the fact table."""
        return self.table.read()

    def merge_new_loads(
        self, through: date | None = None, arrived: DataFrame | None = None
    ) -> list[date]:
        """Merge all unprocessed loads, or build the table from scratch if it has no ledger.

        Loads after ``through`` are deferred. Streaming callers pass new files as ``arrived`` to
        avoid a directory listing. Returns the ingestion dates that were merged.
        """
        intake = Intake.of(self.table.stored, self.landing, through, arrived)
        if intake.is_first:
            self._build(intake)
        elif intake.lost:
            self._take_back(intake)
        elif intake.added:
            self._merge(clean_landed_bars(intake.added_rows()), intake)
        elif intake.files_differ:
            self._commit(self.table.read_in_full().limit(0), intake)
        self.table.publish()
        return sorted({batch.ingestion_date for batch in intake.added})

    def waiting_days(self) -> list[date]:
        """Return the ingestion dates deferred by the last merge, in ascending order."""
        pending = (
            get_ledger_table(self.table.stored)
            .read()
            .filter("is_visible AND NOT is_held")
        )
        return sorted(
            day for (day,) in pending.select("ingestion_date").distinct().collect()
        )

    def withdraw(self, batch: Batch) -> None:
        """Remove a bad load from the landing zone and roll back its changes to the fact table."""
        if not self.landing.withdraw(batch):
            log.info("The landing folder has no %s load of %s", *reversed(batch))
        self.merge_new_loads()

    def _build(self, intake: Intake) -> None:
        log.info("Building %s from all loads", self.table.name)
        raw = intake.all_rows()
        bars = fill_gaps_from_feeds(
            raw, self.table.feed_bars(), find_skewed_tickers(raw)
        )
        self._store(with_indicators_vectorized(bars), intake)

    def _store(self, facts: DataFrame, intake: Intake) -> None:
        default_buckets = min(
            max(math.ceil(intake.landed_bytes() / BYTES_PER_BUCKET), 1), MAX_BUCKETS
        )
        self.table.replace(
            _to_storage_schema(facts), ["period"], self.buckets or default_buckets
        )
        row_counts = self.table.stored.read().groupBy("ticker", "period").count()
        self.table.stored.attachment("sizes").replace(row_counts)
        intake.record()

    def _take_back(self, intake: Intake) -> None:
        """Roll back withdrawn or overwritten loads, finding replacements for only their facts."""
        stale_facts = self.table.read_in_full().filter(
            col("ingestion_date").isin(intake.lost_days)
        )
        stale_keys = stale_facts.select(*BAR_KEY)
        stale_keys, (n_keys, n_bytes, min_date, max_date) = checkpoint_with_metrics(
            stale_keys,
            count("*"),
            total_bytes(stale_keys),
            F.min("date"),
            F.max("date"),
        )
        log.info(
            "%d facts came from the loads of %s",
            n_keys,
            list(map(str, intake.lost_days)),
        )
        if n_keys > self._fold_limit():
            self._build(intake)
            return

        def find_replacements(df: DataFrame) -> DataFrame:
            in_range_df = df.filter(
                col("date").between(min_date, max_date) | col("date").isNull()
            )
            return rows_of_keys(in_range_df, stale_keys, n_keys, n_bytes)

        raw = intake.added_rows().union(find_replacements(intake.all_rows()))
        feed_bars = (
            find_replacements(self.table.feed_bars())
            if "source" in stale_facts.columns
            else None
        )
        bars = fill_gaps_from_feeds(raw, feed_bars).unionByName(
            stale_keys, allowMissingColumns=True
        )
        self._merge(deduplicate_bars(bars), intake)

    def _merge(self, incoming: DataFrame, intake: Intake) -> None:
        incoming = checkpoint(incoming)
        required = _find_required_periods(self._sizes(), incoming)
        required, (n_required, n_bytes, periods) = checkpoint_with_metrics(
            required, count("*"), total_bytes(required), collect_set("period")
        )
        is_stale = coalesce(col("ingestion_date").isin(intake.lost_days), lit(False))
        existing = (
            self.table.read_in_full()
            .filter(col("period").isin(periods) & ~is_stale)
            .join(
                broadcast_if_small(required, n_required, n_bytes),
                ["ticker", "period"],
                "left_semi",
            )
        )
        # Checkpoint to split the scan by file. Under a window it would get just one task per bucket.
        changes = compute_fact_changes(checkpoint(existing), incoming)
        if intake.lost:
            tombstones = incoming.filter(col("close").isNull())
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(changes, intake)

        n_changes = self.table.changes().count()
        log.info(
            "%s has %d changes; read quarters %s",
            self.table.name,
            n_changes,
            sorted(periods),
        )
        if n_changes > self._fold_limit():
            self._store(self.table.read_in_full(), intake)

    def _commit(self, changes: DataFrame, intake: Intake) -> None:
        self.table.stage_changes(_to_storage_schema(changes))
        intake.record()

    def _sizes(self) -> DataFrame:
        """Return lower-bound row counts: an upsert may add no row, and a delete removes one."""
        counts = self.table.stored.attachment("sizes").read()
        changes = self.table.changes()
        if changes is None:
            return counts
        return counts.union(
            changes.select("ticker", "period", -isnull("close").cast("bigint"))
        )

    def _fold_limit(self) -> float:
        counts = self.table.stored.attachment("sizes").read()
        return self.fold_share * (counts.agg(F.sum("count")).first()[0] or 0)
