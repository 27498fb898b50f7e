"""Catalog tables that stay readable during an overwrite and consistent if the job fails."""

import json
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from quotemill.session import new_scratch_path
from quotemill.sources import files

# The marker has its own folder so that it can be found without listing the data files.
_VERSION_MARKER = "_edition/"


class BucketSpec(NamedTuple):
    """A table's bucket count, bucketing columns and sort order within each file."""

    count: int
    columns: Sequence[str]
    sort_by: Sequence[str]


class TableLayout(NamedTuple):
    """A table's schema and physical layout. Partition columns come last in ``columns``."""

    columns: str
    file_format: str
    partition_by: Sequence[str] = ()
    buckets: BucketSpec | None = None

    def write(self, df: DataFrame, name: str, folder: str, **options: str) -> None:
        """Overwrite ``folder``, a data folder of the table ``name``, with ``df``."""
        if buckets := self.buckets:
            # Rebalance first, or every task would write a file for each bucket of each partition.
            with_bucket_df = df.withColumn(
                "_bucket", pmod(F.hash(*buckets.columns), buckets.count)
            )
            df = with_bucket_df.hint("rebalance", *self.partition_by, "_bucket").drop(
                "_bucket"
            )
        writer = df.write.format(self.file_format).partitionBy(*self.partition_by)
        writer = writer.mode("overwrite").options(
            **{"partitionOverwriteMode": "static"} | options
        )
        if not buckets:
            writer.save(folder)
            return
        # Bucketed writes require saveAsTable, so write through a temporary staging table.
        bucket_writer = writer.bucketBy(buckets.count, *buckets.columns).sortBy(
            *buckets.sort_by
        )
        bucket_writer.saveAsTable(f"{name}_staging", path=folder)
        _drop_from_catalog(df.sparkSession, f"{name}_staging")


def _drop_from_catalog(spark: SparkSession, name: str) -> None:
    """Drop a view or external table from the catalog without deleting any files."""
    object_type = (
        "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
    )
    spark.sql(f"DROP {object_type} IDENTIFIER(:name)", args={"name": name})


def create_or_replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a catalog view, first dropping any external table with the same name."""
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType == "EXTERNAL"
    ):
        _drop_from_catalog(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def register_table(
    spark: SparkSession, name: str, layout: TableLayout, folder: str
) -> None:
    """Register ``folder`` as the table's location. This is atomic unless the layout changed."""
    catalog = spark.catalog
    args = {"name": name, "folder": folder, "layout": json.dumps(layout)}
    table_exists = catalog.tableExists(name)
    if table_exists and catalog.getTable(name).description == args["layout"]:
        spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder", args)
        catalog.refreshTable(name)
        return
    if table_exists:
        _drop_from_catalog(spark, name)
    definition = f"({layout.columns}) USING {layout.file_format}"
    if buckets := layout.buckets:
        definition += (
            f" CLUSTERED BY ({', '.join(buckets.columns)}) INTO {buckets.count} BUCKETS"
        )
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) {definition} COMMENT :layout LOCATION :folder",
        args,
    )


class Table:
    """A versioned external table that alternates between two folders under ``location``.

    Each new version is written to the inactive folder and committed with a marker file before the
    catalog is updated. A version can therefore be computed from the previous one, a failed write
    has no effect, and a session with an empty catalog can recover the table from its markers.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.file_format = file_format
        self.location = files.qualify_path(spark, location)
        self.options = dict(options or {})
        self._registered_edition = 0
        self._attachments: dict[str, tuple[int, Table]] = {}

    def sibling(self, suffix: str) -> "Table":
        """Return an auxiliary table stored alongside this one, for job state."""
        name = f"{self.name}_{suffix}"
        location = f"{self.location}_{suffix}"
        return Table(self.spark, name, location, self.file_format, self.options)

    def attachment(self, suffix: str) -> "Table":
        """Return a metadata table for the current version. It is not carried over to the next."""
        version = self.edition()
        if self._attachments.get(suffix, (None,))[0] != version:
            name = f"{self.name}_{suffix}"
            location = f"{self._folder(version)}/_{suffix}"
            self._attachments[suffix] = version, Table(self.spark, name, location)
        return self._attachments[suffix][1]

    def edition(self) -> int:
        """Return the current version number, which is the number of committed full writes."""
        markers = files.matching(self.spark, f"{self.location}/*/{_VERSION_MARKER}*")
        return max(
            (int(marker.rpartition(_VERSION_MARKER)[2]) for marker in markers),
            default=0,
        )

    def exists(self) -> bool:
        """Return whether a committed version exists."""
        return self.edition() > 0

    def current_folder(self) -> str:
        """Return the data folder of the current version."""
        return self._folder(self.edition())

    def read(self) -> DataFrame:
        """Read the current version via the catalog. The result survives one more overwrite."""
        version = self.edition()
        if version == 0:
            raise FileNotFoundError(
                f"Table {self.name} has no complete edition in {self.location}"
            )
        if version != self._registered_edition:
            self._register(version, self.layout())
        return self.spark.table(self.name)

    def layout(self) -> TableLayout:
        """Return the stored layout of the current version."""
        layout_json = files.read_text(self.spark, f"{self.current_folder()}/_layout")
        *fields, buckets = json.loads(layout_json)
        return TableLayout(*fields, buckets and BucketSpec(*buckets))

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
    ) -> None:
        """Create or fully overwrite the table. Partition columns come last in the schema."""
        data_columns = [name for name in df.columns if name not in partition_by]
        schema_ddl = df.select(*data_columns, *partition_by).schema.toNullable().toDDL()
        layout = TableLayout(schema_ddl, self.file_format, partition_by, buckets)
        version = self.edition() + 1
        folder = self._folder(version)
        layout.write(df, self.name, folder, **self.options)
        files.write_text(self.spark, f"{folder}/_layout", json.dumps(layout))
        files.touch(self.spark, f"{folder}/{_VERSION_MARKER}{version}")
        self._register(version, layout)

    def replace_partitions(self, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Overwrite the partitions present in ``df`` in place (dynamic partition overwrite).

        The commit is not atomic, as Spark swaps partitions one at a time. If it is interrupted,
        the caller must rewrite those partitions from their source, not from this table.
        """
        version = self.edition()
        if version == 0:
            self.replace(df, partition_by)
            return
        layout = self.layout()
        options = self.options | {"partitionOverwriteMode": "dynamic"}
        if list(layout.partition_by) != list(partition_by):
            raise ValueError(
                f"Table {self.name} is partitioned by {layout.partition_by}."
            )
        layout.write(df, self.name, self._folder(version), **options)
        if version == self._registered_edition:
            self.spark.catalog.refreshTable(self.name)

    def _folder(self, version: int) -> str:
        return f"{self.location}/{'odd' if version % 2 else 'even'}"

    def _register(self, version: int, layout: TableLayout) -> None:
        register_table(self.spark, self.name, layout, self._folder(version))
        self._registered_edition = version


class Warehouse:
    """A catalog database whose tables are stored under one folder."""

    def __init__(self, spark: SparkSession, database: str, folder: str):
        self.spark = spark
        self.database = database
        self.folder = folder
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :folder",
            args={"database": database, "folder": files.qualify_path(spark, folder)},
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder."""
        return cls(spark, f"quotemill_{uuid.uuid4().hex}", new_scratch_path(spark))

    def table(self, name: str, file_format: str = "parquet", **options: str) -> Table:
        """Return a handle to a ``parquet`` or ``orc`` table, which may not exist yet."""
        location = f"{self.folder}/{name}"
        return Table(
            self.spark, f"{self.database}.{name}", location, file_format, options
        )

    def publish_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view from a query on catalog tables and return it as a DataFrame."""
        create_or_replace_view(self.spark, f"{self.database}.{name}", query)
        return self.spark.table(f"{self.database}.{name}")
