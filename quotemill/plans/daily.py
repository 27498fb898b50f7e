"""Scheduled pipelines, each running as one Spark application from ingestion to published table.

Every stage fully overwrites its own output. If a stage fails, the downstream stages do not run;
to recover, rerun the pipeline.
"""

from datetime import date
from typing import NamedTuple

from quotemill.defaults import HISTORY_START, LOOKBACK_DAYS
from quotemill.plans.dimension import seed_dimension
from quotemill.plans.fact_table import FactTable
from quotemill.plans.facts import rebuild_facts
from quotemill.plans.loads import LoadReport, backfill, daily_load
from quotemill.plans.marts import publish_mart
from quotemill.sources.landing import Landing
from quotemill.sources.provider import Provider
from quotemill.sources.tables import Table, Warehouse


class MarketTables(NamedTuple):
    """The fact, dimension and mart tables maintained by the daily pipeline."""

    facts: FactTable
    dimension: Table
    mart: Table

    @classmethod
    def within(
        cls,
        warehouse: Warehouse,
        facts_name: str = "asset_prices",
        dimension_name: str = "ref_assets",
        mart_name: str = "crypto_prices",
    ) -> "MarketTables":
        """Return handles to the named tables in ``warehouse``."""
        return cls(
            FactTable(warehouse, facts_name),
            warehouse.table(dimension_name),
            warehouse.table(mart_name),
        )


def run_daily(
    provider: Provider,
    dimension_csv: str,
    landing: Landing,
    tables: MarketTables,
    run_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> LoadReport:
    """Ingest the latest bars, rebuild the facts, load the dimension and publish the crypto mart."""
    report = daily_load(provider, landing, run_date, lookback_days)
    rebuild_facts(landing, tables.facts)
    seed_dimension(dimension_csv, tables.dimension)
    publish_mart(tables.facts, tables.dimension, tables.mart)
    return report


def run_backfill(
    provider: Provider,
    landing: Landing,
    fact_table: Table | FactTable,
    run_date: date,
    start_date: date = HISTORY_START,
) -> LoadReport:
    """Ingest a new backfill and rebuild the facts, filling gaps and adjusting for past splits."""
    report = backfill(provider, landing, run_date, start_date)
    rebuild_facts(landing, fact_table)
    return report
