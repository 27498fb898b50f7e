"""Track which landed batches a derived table contains, so that jobs can run incrementally."""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    struct,
    when,
)

from quotemill.schemas import BATCH_COLUMNS
from quotemill.session import checkpoint, checkpoint_with_metrics
from quotemill.sources.landing import Batch, Landing, batch_filter
from quotemill.sources.tables import Table

PARTS_PER_TASK = 1_000_000


def get_ledger_table(table: Table) -> Table:
    """Return the ledger of :meth:`Landing.parts` seen by ``table``; ``is_held`` marks loaded ones."""
    return table.attachment("loads")


@dataclass(frozen=True)
class Intake:
    """An incremental load plan: the batches whose rows a table must add, remove or defer.

    The ledger is compared with the landing zone in Spark, and only the batches that differ are
    collected to the driver. A re-ingested batch appears in both ``added`` and ``lost``.
    ``is_first`` is true if the table does not exist or was written by another job.
    """

    landing: Landing
    table: Table
    parts: DataFrame
    n_parts: int
    is_first: bool
    added: list[Batch]
    lost: list[Batch]
    waiting: list[Batch]
    files_differ: bool

    @classmethod
    def of(
        cls,
        table: Table,
        landing: Landing,
        as_of: date | None = None,
        arrived: DataFrame | None = None,
    ) -> "Intake":
        """Compare a table's ledger with the ``arrived`` files, or by default with all landed files.

        New batches ingested after ``as_of`` are deferred.
        """
        ledger = get_ledger_table(table)
        known_parts = ledger.read() if table.exists() and ledger.exists() else None
        part_key = struct(*BATCH_COLUMNS, "content_id").alias("part")
        landed_parts = _resolve_landed_parts(landing, known_parts, arrived).select(
            "*", part_key
        )
        if known_parts is None:
            empty_versions = array().cast("array<string>")
            comparison_df = landed_parts.withColumns(
                {"was_held": lit(False), "versions": empty_versions}
            )
        else:
            previous_state = known_parts.groupBy(part_key).agg(
                bool_or("is_held").alias("was_held"),
                collect_set("version").alias("versions"),
            )
            comparison_df = landed_parts.join(previous_state, "part", "full")
        was_held = col("was_held")
        is_held = col("is_held")
        is_visible = col("is_visible")
        is_due = lit(True) if as_of is None else col("ingestion_date") <= as_of
        is_known_version = coalesce(
            array_contains("versions", col("version")), lit(False)
        )
        parts, (n_parts, *batch_sets, files_differ) = checkpoint_with_metrics(
            comparison_df.fillna(False).withColumn(
                "is_held", is_visible & (was_held | is_due)
            ),
            count("version"),
            _collect_batches_where(is_held & ~was_held),
            _collect_batches_where(was_held & ~is_held),
            _collect_batches_where(is_visible & ~is_held),
            bool_or(~is_known_version),
        )
        batch_lists = (
            sorted(Batch(*batch) for batch in batch_set) for batch_set in batch_sets
        )
        existing_parts = parts.filter(col("version").isNotNull())
        return cls(
            landing,
            table,
            existing_parts,
            n_parts,
            known_parts is None,
            *batch_lists,
            bool(files_differ),
        )

    @property
    def lost_days(self) -> list[date]:
        return sorted({batch.ingestion_date for batch in self.lost})

    def landed_bytes(self) -> int:
        """Return the total size of all landed files in bytes."""
        return (
            self.parts.select("version", "size")
            .distinct()
            .agg(F.sum("size"))
            .first()[0]
            or 0
        )

    def added_rows(self) -> DataFrame:
        """Read the landed rows that still need to be loaded into the table."""
        added_parts = self.parts.filter(col("is_held") & ~col("was_held"))
        return self.landing.read_parts(added_parts, self.added)

    def all_rows(self) -> DataFrame:
        """Read all landed rows that the table should contain, excluding deferred batches."""
        return self.landing.read(self.parts).filter(~batch_filter(self.waiting))

    def record(self) -> None:
        """Commit this load to the ledger. A job interrupted before the commit starts over."""
        entries = self.parts.drop("part", "was_held", "versions")
        num_partitions = max(math.ceil(self.n_parts / PARTS_PER_TASK), 1)
        get_ledger_table(self.table).replace(entries.coalesce(num_partitions))


def _collect_batches_where(condition: Column) -> Column:
    return collect_set(when(condition, col("part").dropFields("content_id")))


def _resolve_landed_parts(
    landing: Landing, known_parts: DataFrame | None, arrived: DataFrame | None
) -> DataFrame:
    """Return the current landed parts, avoiding a full listing where possible.

    Files from new batches are appended to the known parts. A new file in a known batch may have
    replaced existing files, so the landing zone is listed again in that case.
    """
    if arrived is None or known_parts is None:
        return landing.parts(known_parts)
    new_parts = checkpoint(
        landing.parts(
            known_parts, among=arrived.join(known_parts, "version", "left_anti")
        )
    )
    combined_parts = known_parts.drop("is_held").unionByName(new_parts)
    if new_parts.join(known_parts, list(BATCH_COLUMNS), "left_semi").isEmpty():
        return combined_parts
    return landing.parts(combined_parts)
