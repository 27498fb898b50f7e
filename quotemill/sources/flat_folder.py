"""Read an external loader's unpartitioned directory, where each load is a file named by date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from quotemill.operators.ingest import coerce_landing_types
from quotemill.sources.raw_folder import (
    LOAD_FILE_PATTERN,
    RawFolder,
    date_from_filename,
    load_kind_from_filename,
)


class FlatFolder(RawFolder):
    """Reads ``historical_DAY.parquet`` and ``DAY.parquet`` files into the landing schema.

    A large load may be split into numbered files, such as ``DAY.2.parquet``, or be a directory with
    such a name. Other files are ignored. The file name determines ``load_kind`` and is the fallback
    for a null ``ingestion_date``. NaN is read as null.
    """

    def read(self, listing_df: DataFrame | None = None) -> DataFrame:
        """Read all loads. Filters by file name, as only this scan can include unlisted files."""
        return super().read(listing_df).filter(col("file").rlike(LOAD_FILE_PATTERN))

    def _described(self, listing_df: DataFrame) -> DataFrame:
        return (
            super()._described(listing_df).filter(col("file").rlike(LOAD_FILE_PATTERN))
        )

    def _scan(self, layout: str, encoding: str, paths: Sequence[str]) -> DataFrame:
        ingestion_date = coalesce("ingestion_date", date_from_filename())
        return coerce_landing_types(super()._scan(layout, encoding, paths)).withColumns(
            {"ingestion_date": ingestion_date, "load_kind": load_kind_from_filename()}
        )
