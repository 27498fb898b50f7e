"""Tables with an ``outcome`` partition that separates accepted from quarantined rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from quotemill.session import without_partition_sort
from quotemill.sources.tables import Table

ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def outcome(is_rejected: Column) -> Column:
    """Return the ``outcome`` partition value for each row."""
    return when(is_rejected, QUARANTINED).otherwise(ACCEPTED)


def write_with_quarantine(df: DataFrame, is_rejected: Column, table: Table) -> None:
    """Overwrite both partitions in a single write so that they always come from the same run."""
    with without_partition_sort(df.sparkSession):
        table.replace(df.withColumn("outcome", outcome(is_rejected)), ["outcome"])


def read_outcome(table: Table, partition_value: str) -> DataFrame:
    """Read the :data:`ACCEPTED` or :data:`QUARANTINED` partition."""
    return table.read().filter(col("outcome") == partition_value).drop("outcome")
