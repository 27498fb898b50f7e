"""Publish named reports as warehouse tables."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from quotemill.plans.daily import MarketTables
from quotemill.quality.published import ERROR, check_tables
from quotemill.registry import Query
from quotemill.sources.tables import Warehouse

log = logging.getLogger(__name__)


class FailedCheckError(RuntimeError):
    """Raised when a published table fails an error-severity data quality check."""


def read_report_inputs(tables: MarketTables) -> dict[str, DataFrame]:
    """Read the fact and dimension tables that exist, keyed by the input names reports use."""
    tables_by_name = {"asset_prices": tables.facts, "ref_assets": tables.dimension}
    return {
        name: table.read() for name, table in tables_by_name.items() if table.exists()
    }


def publish_reports(
    reports: Mapping[str, Query], inputs: Mapping[str, DataFrame], warehouse: Warehouse
) -> None:
    """Overwrite the table named after each report. All read the same version of ``inputs``."""
    for name, report in reports.items():
        table = warehouse.table(name)
        table.replace(report(warehouse.spark, inputs))
        log.info("Published %s", table.name)


def verify_tables(tables: MarketTables, asset_class: str = "crypto") -> None:
    """Check the published tables, log each failed check and raise if any has error severity."""
    checks = check_tables(*(table.read() for table in tables), asset_class)
    failed = checks.filter("failures > 0").collect()
    for check in failed:
        log.warning("%s: check %s (%s) has %d failures", *check)
    errors = [check.check_name for check in failed if check.severity == ERROR]
    if errors:
        raise FailedCheckError(f"Failed checks: {', '.join(errors)}")
