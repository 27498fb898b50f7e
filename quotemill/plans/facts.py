"""Fully rebuild the fact table from the landing zone."""

import logging
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count

from quotemill.operators.bars import find_skewed_tickers
from quotemill.operators.indicators import build_facts, find_changed_facts
from quotemill.plans.fact_table import FactTable
from quotemill.sources.landing import Landing
from quotemill.sources.tables import Table

log = logging.getLogger(__name__)


def filter_landed_as_of(raw_df: DataFrame, as_of: date | None) -> DataFrame:
    """Return the rows ingested on or before ``as_of``, or all rows if it is None."""
    return raw_df if as_of is None else raw_df.filter(col("ingestion_date") <= as_of)


def rebuild_facts(
    landing: Landing, fact_table: Table | FactTable, as_of: date | None = None
) -> int:
    """Overwrite the fact table from all batches, or from those ingested up to ``as_of``.

    Facts are partitioned by asset class so that marts benefit from partition pruning. If secondary
    provider feeds are registered, their bars fill the gaps. The date encodings of externally
    written files are cached in a sibling table, so planning the next rebuild only has to read the
    footers of new files.

    Returns the number of landed input rows, collected as an observed metric.
    """
    base_table = fact_table.stored if isinstance(fact_table, FactTable) else fact_table
    landed_df = landing.read_remembering(base_table.sibling("encodings"))
    raw_df = filter_landed_as_of(landed_df, as_of)
    observation = Observation()
    feed_bars = fact_table.feed_bars() if isinstance(fact_table, FactTable) else None
    skewed_tickers = find_skewed_tickers(
        raw_df.select("ticker").observe(observation, count("*").alias("rows"))
    )
    facts_df = build_facts(
        raw_df,
        None if feed_bars is None else filter_landed_as_of(feed_bars, as_of),
        skewed_tickers,
    )
    fact_table.replace(facts_df, ["asset_class"])
    try:
        raw_row_count = observation.get["rows"]
    except (KeyError, Py4JJavaError):
        # With empty input, Spark prunes the empty stage and its observed metric from the plan.
        raw_row_count = raw_df.count()
    log.info("Rebuilt %s from %d landed rows", fact_table.name, raw_row_count)
    return raw_row_count


def refresh_facts(landing: Landing, fact_table: Table | FactTable) -> DataFrame:
    """Rebuild an existing fact table and return the facts that differ from its previous version."""
    previous_facts = fact_table.read()
    rebuild_facts(landing, fact_table)
    return find_changed_facts(previous_facts, fact_table.read())
