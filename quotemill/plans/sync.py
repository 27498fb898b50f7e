"""Sync the landing folder and the fact table with an external loader's flat folder."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from quotemill.plans.fact_table import FactTable
from quotemill.plans.merge import MergedFacts
from quotemill.schemas import BATCH_COLUMNS
from quotemill.sources import files
from quotemill.sources.flat_folder import FlatFolder
from quotemill.sources.landing import Batch, Landing, batch_filter
from quotemill.sources.raw_folder import RawFolder, is_own
from quotemill.sources.tables import Table

log = logging.getLogger(__name__)


class SyncReport(NamedTuple):
    """The batches that differed between the flat folder and the landing folder."""

    added: list[Batch]
    overwritten: list[Batch]
    deleted: list[Batch]


def sync_flat_folder(
    flat_folder: str, landing_folder: str, facts: FactTable
) -> SyncReport:
    """Mirror a :class:`FlatFolder` into the landing folder, then merge into the fact table.

    Batches are compared by row checksums, so the result is independent of previous runs and an
    interrupted sync is safe to rerun. Copying either folder, touching its files or splitting a load
    into different files has no effect. The flat folder is never modified. Deleted batches are
    withdrawn, which retains their files next to the landing folder.
    """
    spark = facts.spark
    source = FlatFolder(spark, flat_folder)
    landing = Landing(spark, landing_folder)
    target = RawFolder(spark, landing_folder)
    outer_path, inner_path = sorted([f"{source.path}/", f"{target.path}/"])
    if inner_path.startswith(outer_path):
        raise ValueError("The flat folder and the landing folder must lie apart.")
    files.make_folder(spark, landing_folder)

    checksums_df = _collect_checksums(
        source, target, facts.stored.sibling("synced_files")
    )
    report, external_batches = _diff_batches(checksums_df)
    for change_type, batches in report._asdict().items():
        log.info(
            "Batches %s: %s", change_type, [f"{kind} {day}" for day, kind in batches]
        )
    if to_withdraw := [*report.deleted, *external_batches]:
        landing.withdraw(*to_withdraw)
    if changed := [*report.added, *report.overwritten]:
        source_df = source.read_files(
            checksums_df.filter(~col("is_landed") & batch_filter(changed))
        )
        landing.write(source_df.filter(batch_filter(changed)))
    MergedFacts(landing, facts).merge_new_loads()
    return report


def _collect_checksums(
    source: RawFolder, target: RawFolder, cache_table: Table
) -> DataFrame:
    """Return the checksums of both folders. ``cache_table`` only avoids rereading known files."""
    cached_df = cache_table.read() if cache_table.exists() else None
    source_df, target_df = (
        folder.checksums(folder.listing(), cached_df).withColumn(
            "is_landed", lit(folder is target)
        )
        for folder in (source, target)
    )
    cache_table.replace(source_df.unionByName(target_df).hint("rebalance"))
    return cache_table.read().filter(col("checksum").isNotNull())


def _diff_batches(checksums_df: DataFrame) -> tuple[SyncReport, list[Batch]]:
    """Return the sync report and the overwritten batches that contain externally written files.

    Those files would survive an overwrite, so their batches must be withdrawn first.
    """
    is_landed = col("is_landed")
    checksum = col("checksum")
    batches_df = checksums_df.groupBy(*BATCH_COLUMNS).agg(
        F.sum(when(~is_landed, checksum)).alias("delivered"),
        F.sum(when(is_landed, checksum)).alias("landed"),
        bool_or(is_landed & ~is_own()),
    )
    diff_df = batches_df.filter(~col("delivered").eqNullSafe(col("landed")))
    report = SyncReport([], [], [])
    external_batches = []
    for day, kind, source_checksum, target_checksum, has_external_files in sorted(
        diff_df.collect()
    ):
        if target_checksum is None:
            report.added.append(Batch(day, kind))
        elif source_checksum is None:
            report.deleted.append(Batch(day, kind))
        else:
            report.overwritten.append(Batch(day, kind))
            external_batches += [Batch(day, kind)] * has_external_files
    return report, external_batches
