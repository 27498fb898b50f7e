"""Jobs that seed the asset dimension, merge edits into it and maintain its version history."""

from pyspark.sql import DataFrame

from quotemill.operators.dimension import apply_edits, last_edits, build_version_history
from quotemill.sources.dimension_csv import read_dimension_csv
from quotemill.sources.tables import Table


def seed_dimension(csv_path: str, dimension_table: Table) -> None:
    """Overwrite the dimension from CSV. A malformed record fails the job without changing the table."""
    dimension_table.replace(read_dimension_csv(dimension_table.spark, csv_path))


def merge_edits(edits: DataFrame, dimension_table: Table) -> None:
    """Apply inserts, updates and deletes to the dimension table.

    The latest edit per ticker, including deletes, is persisted in a sibling table, so duplicate
    edits and stale out-of-order edits have no effect.
    """
    latest_edits_table = dimension_table.sibling("last_edits")
    combined_edits = (
        latest_edits_table.read().unionByName(edits)
        if latest_edits_table.exists()
        else edits
    )
    latest_edits_table.replace(last_edits(combined_edits))
    dimension_table.replace(
        apply_edits(dimension_table.read(), latest_edits_table.read())
    )


def write_history(edits: DataFrame, history_table: Table) -> None:
    """Overwrite the history table with dimension versions and their validity periods (SCD Type 2)."""
    history_table.replace(build_version_history(edits))
