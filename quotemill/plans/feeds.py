"""Ingest line-delimited daily bars from secondary providers and use them to fill gaps in the facts."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from quotemill.operators.ingest import get_ticker_classes
from quotemill.operators.joins import prepare_lookup_table
from quotemill.plans.fact_table import FactTable
from quotemill.plans.facts import rebuild_facts
from quotemill.plans.quarantine import ACCEPTED, outcome, read_outcome
from quotemill.schemas import BATCH_COLUMNS
from quotemill.sources.feeds import LINE_PARSERS
from quotemill.sources.landing import Landing
from quotemill.sources.tables import Table

log = logging.getLogger(__name__)


def _repartition_for_parsing(lines: DataFrame) -> DataFrame:
    """Repartition input with fewer partitions than cores, as parsing costs far more than a shuffle."""
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    return (
        lines.repartition(parallelism, "line_id")
        if lines.rdd.getNumPartitions() < parallelism
        else lines
    )


def ingest_feeds(
    lines: DataFrame, deliveries: Table, universe: DataFrame | None = None
) -> None:
    """Parse feed lines and write one batch per delivery date and format (stored as ``load_kind``).

    A batch contains both accepted and quarantined lines, so re-ingesting a delivery overwrites both
    without affecting other batches. Quarantined lines retain their raw text and ``reject_reason``
    so they can be corrected and resubmitted. ``asset_class`` is looked up in ``universe`` and is
    null for unlisted tickers.
    """
    repartitioned_lines = _repartition_for_parsing(lines)
    parsed_by_format = (
        parse(repartitioned_lines.filter(col("file_format") == file_format)).withColumn(
            "load_kind", lit(file_format)
        )
        for file_format, parse in LINE_PARSERS.items()
    )
    is_rejected = col("reject_reason").isNotNull()
    parsed_df = reduce(DataFrame.union, parsed_by_format).withColumns(
        {"line": when(is_rejected, col("line")), "outcome": outcome(is_rejected)}
    )
    if universe is None:
        parsed_df = parsed_df.withColumn("asset_class", lit(None).cast("string"))
    else:
        ticker_classes = prepare_lookup_table(get_ticker_classes(universe))
        parsed_df = parsed_df.join(ticker_classes, "ticker", "left").select(
            *parsed_df.columns, "asset_class"
        )
    batches = parsed_df.withColumnRenamed("delivered_on", "ingestion_date")
    deliveries.replace_partitions(
        batches.hint("rebalance", *BATCH_COLUMNS), BATCH_COLUMNS
    )


def find_unlisted_tickers(deliveries: Table) -> DataFrame:
    """Count accepted ``bars`` per batch and unlisted ticker. These bars are excluded from the facts."""
    unlisted_bars = read_outcome(deliveries, ACCEPTED).filter(
        col("asset_class").isNull()
    )
    return unlisted_bars.groupBy(*BATCH_COLUMNS, "ticker").agg(count("*").alias("bars"))


def land_feeds(
    lines: DataFrame,
    universe: DataFrame,
    landing: Landing,
    deliveries: Table,
    fact_table: FactTable,
) -> DataFrame:
    """Ingest feed deliveries, then rebuild the facts from the primary loads and all deliveries.

    Subsequent rebuilds and merges of the fact table retain the feed bars. Returns the result of
    :func:`find_unlisted_tickers`.
    """
    ingest_feeds(lines, deliveries, universe)
    fact_table.fill_gaps_from(deliveries)
    rebuild_facts(landing, fact_table)
    unlisted_tickers = find_unlisted_tickers(deliveries)
    log.info(
        "%d delivered tickers are not listed",
        unlisted_tickers.select("ticker").distinct().count(),
    )
    return unlisted_tickers
