"""Merge-on-read fact table: a base snapshot combined with subsequent changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, quarter, unix_date, year

from quotemill.functions.values import zero_if_null
from quotemill.plans.ledger import get_ledger_table
from quotemill.plans.quarantine import ACCEPTED
from quotemill.schemas import FACT_COLUMNS, INDICATOR_COLUMNS, PRICE_COLUMNS
from quotemill.session import create_local_df
from quotemill.sources.tables import (
    BucketSpec,
    TableLayout,
    Table,
    Warehouse,
    register_table,
    create_or_replace_view,
)

# Null-free form of the fact key, so that joins on it can use bucketing.
BUCKET_COLUMNS = ("ticker", "day")
# These columns have high cardinality, so Parquet would build a dictionary per file only to discard it.
_DISABLE_DICTIONARY_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false"
    for name in (*PRICE_COLUMNS, *INDICATOR_COLUMNS)
}


def period() -> Column:
    """Return a bar's year-quarter partition value, such as 20262. Null dates map to 0 and sort first."""
    return zero_if_null(year("date") * 10 + quarter("date"))


def day_number() -> Column:
    """Return a bar's ``day`` key: days since the Unix epoch, or the minimum int for a null date."""
    return coalesce(unix_date("date"), lit(-(2**31)))


class FactTable:
    """A merge-on-read view ``name`` over the tables ``<name>_stored`` and ``<name>_changes``.

    Backfilling a few tickers touches a few rows in every file of the table. To avoid rewriting
    those files, a merge appends the changed facts as a new partition of the changes table, where a
    null close is a tombstone. Changes take effect once the merge is committed to the ledger. Both
    tables are bucketed identically, so the view joins them without a shuffle. Overwriting the base
    table atomically invalidates the changes.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.spark = warehouse.spark
        self.name = f"{warehouse.database}.{name}"
        location = f"{warehouse.folder}/{name}"
        options = {"compression": "zstd"} | _DISABLE_DICTIONARY_OPTIONS
        self.stored = Table(
            self.spark, f"{self.name}_stored", location, options=options
        )
        self._feed_link = self.stored.sibling("feed_link")
        self._published_version = None

    def exists(self) -> bool:
        """Check whether a complete base snapshot exists."""
        return self.stored.exists()

    def version(self) -> tuple[int, int]:
        """Return the base snapshot version and the number of merges committed on top of it."""
        return self.stored.edition(), max(
            get_ledger_table(self.stored).edition() - 1, 0
        )

    def read(self) -> DataFrame:
        """Read the current facts through the catalog view."""
        self.publish()
        return self.spark.table(self.name)

    def read_in_full(self) -> DataFrame:
        """Read the current facts with all stored columns, including internal ones like ``period``."""
        self.publish()
        _, merge_count = self._published_version
        return self.spark.sql(
            self._statement(self.spark.table(self.stored.name).columns, merge_count)
        )

    def changes(self) -> DataFrame | None:
        """Return the rows changed by each ``merge`` since the base snapshot, or None if no merges."""
        self.publish()
        _, merge_count = self._published_version
        if not merge_count:
            return None
        return self.spark.table(f"{self.name}_changes").filter(
            col("merge") <= merge_count
        )

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), num_buckets: int = 0
    ) -> None:
        """Create or overwrite the table. Rows within each bucket are sorted by asset class."""
        bucket_spec = BucketSpec(
            num_buckets, BUCKET_COLUMNS, ("asset_class", *BUCKET_COLUMNS)
        )
        self.stored.replace(df, partition_by, bucket_spec if num_buckets else None)
        self.publish()

    def stage_changes(self, changes_df: DataFrame) -> None:
        """Stage the next merge's changes, overwriting any left by an interrupted attempt."""
        partition_path = f"{self._changes_folder()}/merge={self.version()[1] + 1}"
        self._changes_layout().write(changes_df, f"{self.name}_changes", partition_path)

    def publish(self) -> None:
        """Update the catalog view to include all committed merges."""
        if (version := self.version()) == self._published_version:
            return
        stored_columns = self.stored.read().columns
        view_columns = [
            name for name in (*FACT_COLUMNS, "source") if name in stored_columns
        ]
        if version[1]:
            layout = self._changes_layout()
            changes_path = self._changes_folder()
            register_table(self.spark, f"{self.name}_changes", layout, changes_path)
        create_or_replace_view(
            self.spark, self.name, self._statement(view_columns, version[1])
        )
        self._published_version = version

    def fill_gaps_from(self, deliveries: Table) -> None:
        """Register secondary providers' deliveries as the gap-fill source for later rebuilds and merges."""
        feed_metadata = (
            deliveries.location,
            deliveries.file_format,
            deliveries.read().schema.toDDL(),
        )
        metadata_df = create_local_df(
            self.spark,
            [feed_metadata],
            "location string, format string, columns string",
        )
        self._feed_link.replace(metadata_df.coalesce(1))

    def feed_bars(self) -> DataFrame | None:
        """Return accepted feed bars for tickers in the universe, or None if no feed is registered."""
        if not self._feed_link.exists():
            return None
        location, file_format, schema = self._feed_link.read().first()
        feed_path = Table(self.spark, f"{self.name}_feeds", location).current_folder()
        feed_df = self.spark.read.load(feed_path, file_format, schema)
        return feed_df.filter(
            (col("outcome") == ACCEPTED) & col("asset_class").isNotNull()
        )

    def _changes_folder(self) -> str:
        return f"{self.stored.current_folder()}/_changes"

    def _changes_layout(self) -> TableLayout:
        base_layout = self.stored.layout()
        return base_layout._replace(
            columns=f"{base_layout.columns}, merge int", partition_by=()
        )

    def _statement(self, columns: Sequence[str], merge_count: int) -> str:
        select_list = ", ".join(columns)
        if not merge_count:
            return f"SELECT {select_list} FROM {self.stored.name}"
        changes_subquery = (
            f"(SELECT * FROM {self.name}_changes WHERE merge <= {merge_count})"
        )
        join_keys = ", ".join(BUCKET_COLUMNS)
        return f"""
            SELECT {select_list} FROM {self.stored.name} ANTI JOIN {changes_subquery} changed USING ({join_keys})
            UNION ALL
            SELECT {select_list}
            FROM (SELECT *, max(merge) OVER (PARTITION BY {join_keys}) AS last_merge FROM {changes_subquery})
            WHERE merge = last_merge AND close IS NOT NULL
        """
