"""Refresh the fact table and the crypto mart whenever new batches arrive."""

from pyspark.sql import DataFrame

from quotemill.plans.daily import MarketTables
from quotemill.plans.marts import refresh_mart
from quotemill.plans.merge import MergedFacts
from quotemill.sources.landing import Landing
from quotemill.streaming.sinks import StreamRun


def refresh_on_arrival(
    landing: Landing, tables: MarketTables, run: StreamRun
) -> MergedFacts:
    """Merge new files into the fact table, including late data, and refresh the mart's quarters.

    The dimension table must exist. Returns the :class:`MergedFacts` for reading the facts.
    """
    merger = MergedFacts(landing, tables.facts)

    def process_batch(new_files_df: DataFrame | None) -> None:
        merger.merge_new_loads(arrived=new_files_df)
        refresh_mart(*tables)

    run.follow(landing, process_batch)
    return merger
