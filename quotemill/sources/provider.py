"""Read the quote provider's bars and the asset universe that defines which tickers to load."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemill.schemas import ASSET_UNIVERSE, PROVIDER_BARS
from quotemill.session import create_local_df
from quotemill.sources.datasets import read_files, table_path
from quotemill.sources.panels import unpivot_columns


@dataclass(frozen=True)
class Provider:
    """Reader for provider bars and the asset universe, optionally filtered to ``tickers``.

    The source has one row per ticker and day or, if ``is_wide``, one column group per ticker.
    """

    spark: SparkSession
    bars_path: str
    universe_path: str
    file_format: str = "parquet"
    tickers: Sequence[str] | None = None
    is_wide: bool = False

    @classmethod
    def of_data_folder(cls, spark: SparkSession, data_dir: str) -> "Provider":
        """Create a provider from the tables in a data directory."""
        return cls(
            spark,
            table_path(data_dir, "provider_bars"),
            table_path(data_dir, "asset_universe"),
        )

    def bars(self) -> DataFrame:
        """Read the bars in long format, either unadjusted with ``adj_close`` or pre-adjusted."""
        if self.is_wide:
            # A panel's column names depend on its tickers, so the schema cannot be declared.
            reader = self.spark.read.options(
                header=True, enforceSchema=False, mergeSchema=True
            )
            return self._requested(
                unpivot_columns(reader.load(self.bars_path, self.file_format))
            )
        return self._read(self.bars_path, PROVIDER_BARS)

    def universe(self) -> DataFrame:
        """Read the asset universe. Requested tickers missing from it get a null asset class."""
        universe_df = self._read(self.universe_path, ASSET_UNIVERSE)
        if self.tickers is None:
            return universe_df
        requested_rows = [(ticker, None) for ticker in self.tickers]
        return universe_df.union(
            create_local_df(self.spark, requested_rows, ASSET_UNIVERSE)
        )

    def _read(self, path: str, schema: str) -> DataFrame:
        return self._requested(read_files(self.spark, path, schema, self.file_format))

    def _requested(self, df: DataFrame) -> DataFrame:
        return (
            df if self.tickers is None else df.filter(col("ticker").isin(*self.tickers))
        )
