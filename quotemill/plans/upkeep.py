"""Landing folder maintenance: compaction and validation. Neither modifies the landed data."""

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, first

from quotemill.operators.bars import BAR_KEY, drop_missing_close
from quotemill.operators.ingest import coerce_landing_types
from quotemill.operators.joins import filter_by_keys, prepare_lookup_table
from quotemill.plans.quarantine import write_with_quarantine
from quotemill.quality.rules import with_rule_violations
from quotemill.sources import files
from quotemill.sources.landing import COMPACTED_MARKER, Landing
from quotemill.sources.tables import Table

SKEW_THRESHOLD_ROWS = 100_000


def drop_superseded_rows(
    raw_df: DataFrame, crowded_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Return, for each bar, the distinct rows from the latest load that has a close for it.

    All distinct rows of that load are kept, so a bar may have any number of rows. Skewed keys, with
    more than ``crowded_rows`` rows, are identified first and filtered with a semi join, which
    avoids sorting them in a single task.
    """
    valid_df = coerce_landing_types(drop_missing_close(raw_df))
    skewed_keys_df = prepare_lookup_table(
        valid_df.groupBy(*BAR_KEY)
        .agg(count("*").alias("rows"), F.max("ingestion_date").alias("ingestion_date"))
        .filter(col("rows") > crowded_rows)
        .drop("rows")
    )
    latest_first_window = Window.partitionBy(*BAR_KEY).orderBy(desc("ingestion_date"))
    unskewed_df = (
        filter_by_keys(valid_df, skewed_keys_df.select(*BAR_KEY), "left_anti")
        .repartition(*BAR_KEY)
        .withColumn("newest_load", first("ingestion_date").over(latest_first_window))
        .filter(col("ingestion_date") == col("newest_load"))
        .drop("newest_load")
    )
    return unskewed_df.distinct().union(
        filter_by_keys(valid_df, skewed_keys_df, "left_semi").distinct()
    )


def compact_landing(landing: Landing, archive_root: str) -> str:
    """Compact the landing folder into a few files in a new folder under ``archive_root``.

    Pass the returned folder as the ``archive`` of a new, empty landing folder. Nothing is
    overwritten, so an interrupted or repeated run cannot lose data. Withdrawing a compacted load
    requires the old folders, which still contain the rows it superseded.
    """
    output_dir = f"{archive_root}/compacted-{uuid.uuid4().hex}"
    drop_superseded_rows(landing.read()).write.parquet(output_dir)
    files.touch(landing.spark, f"{output_dir}/{COMPACTED_MARKER}")
    return output_dir


def validate_landing(landing: Landing, output_table: Table) -> None:
    """Write each landed row as either accepted or quarantined with its failure ``reasons``."""
    validated_df = with_rule_violations(landing.read())
    write_with_quarantine(validated_df, col("reasons") != "", output_table)
