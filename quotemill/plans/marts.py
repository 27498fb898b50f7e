"""Publish reporting models from the stored fact and dimension tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col

from quotemill.operators.marts import build_class_mart, build_class_mart_sql
from quotemill.plans.fact_table import FactTable
from quotemill.session import create_local_df, without_partition_sort
from quotemill.sources import files
from quotemill.sources.tables import Table, Warehouse


class Materialization(StrEnum):
    """How a model is materialized: as a table, a catalog view or an unpersisted DataFrame."""

    TABLE = "table"
    VIEW = "view"
    EPHEMERAL = "ephemeral"


CLASS_MODELS = {
    "crypto": Materialization.TABLE,
    "stock": Materialization.VIEW,
    "etf": Materialization.EPHEMERAL,
}


@dataclass(frozen=True)
class Target:
    """A fixed output path for consumers that know only its ``location``, format and options.

    Unlike a :class:`Table`, it is overwritten in place, so it is incomplete during a write.
    """

    location: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame) -> None:
        """Overwrite the files at the location. Raise if it contains data subdirectories."""
        if files.matching(df.sparkSession, f"{self.location}/[^_.]*/*"):
            raise ValueError(f"{self.location} holds more than a published table.")
        df.write.mode("overwrite").options(**self.options).save(
            self.location, self.file_format
        )

    def read(self, spark: SparkSession, like: DataFrame) -> DataFrame:
        """Read the export with the schema of ``like``, since text formats do not store types."""
        return spark.read.load(
            self.location, self.file_format, like.schema, **self.options
        )


@dataclass(frozen=True)
class Model:
    """A model with any ``leading`` fact columns, then the mart columns, for given asset classes.

    A table model is written to ``target`` if set, and to the warehouse otherwise.
    """

    name: str
    asset_classes: Sequence[str]
    materialization: Materialization
    target: Target | None = None
    leading: Sequence[str] = ()


def publish_mart(
    facts: FactTable, dimension: Table, mart: Table, asset_class: str = "crypto"
) -> None:
    """Overwrite the mart table for one asset class."""
    mart.replace(build_class_mart(facts.read(), dimension.read(), asset_class))


def refresh_mart(
    facts: FactTable, dimension: Table, mart: Table, asset_class: str = "crypto"
) -> None:
    """Incrementally refresh a mart partitioned by ``period``, overwriting only changed quarters.

    The mart records the last merge it processed. A new version of the base fact table or of the
    dimension triggers a full refresh.
    """
    facts_version, latest_merge = facts.version()
    state = (facts_version, dimension.edition(), asset_class, latest_merge)
    state_table = mart.attachment("inputs") if mart.exists() else None
    prev_state = (
        tuple(state_table.read().first())
        if state_table and state_table.exists()
        else ()
    )
    if prev_state == state:
        return
    partition_cols = ["period"]
    mart_df = build_class_mart(
        facts.read_in_full(), dimension.read(), asset_class, partition_cols
    )
    stale_periods = None
    if prev_state[:-1] == state[:-1]:
        stale_periods = _find_replaceable_periods(
            facts, mart, asset_class, prev_state[-1], latest_merge
        )
    with without_partition_sort(mart.spark):
        if stale_periods is None:
            mart.replace(mart_df.hint("rebalance", *partition_cols), partition_cols)
        else:
            changed_df = mart_df.filter(col("period").isin(stale_periods))
            mart.replace_partitions(
                changed_df.hint("rebalance", *partition_cols), partition_cols
            )
    schema = "facts int, dimension int, asset_class string, merges int"
    mart.attachment("inputs").replace(
        create_local_df(mart.spark, [state], schema).coalesce(1)
    )


def _find_replaceable_periods(
    facts: FactTable,
    mart: Table,
    asset_class: str,
    processed_merge: int,
    latest_merge: int,
) -> list[int] | None:
    """Return quarters changed since ``processed_merge``, or None if a mart partition became empty.

    A partition overwrite cannot empty a partition. The fact table is scanned only for quarters in
    which the latest merge upserted no rows of this asset class.
    """
    matches_class = col("asset_class") == asset_class
    is_latest_upsert = (
        (col("merge") == latest_merge) & matches_class & col("close").isNotNull()
    )
    changes = facts.changes().filter(col("merge") > processed_merge)
    has_upserts_by_period = dict(
        changes.groupBy("period").agg(bool_or(is_latest_upsert)).collect()
    )
    if maybe_empty := {
        period
        for period, has_upserts in has_upserts_by_period.items()
        if not has_upserts
    }:
        remaining = facts.read_in_full().filter(
            matches_class & col("period").isin(list(maybe_empty))
        )
        empty_periods = maybe_empty - {
            period for (period,) in remaining.select("period").distinct().collect()
        }
        if not mart.read().filter(col("period").isin(list(empty_periods))).isEmpty():
            return None
    return list(has_upserts_by_period)


def publish_model(
    facts: FactTable, dimension: Table, warehouse: Warehouse, model: Model
) -> DataFrame:
    """Materialize a model, replacing any previous version, and return the published data.

    A view references both tables by name, so it reflects every refresh of either one.
    """
    for table in (facts, dimension):
        table.read()
    statement = build_class_mart_sql(
        facts.name, dimension.name, model.asset_classes, model.leading
    )
    if model.materialization == Materialization.VIEW:
        return warehouse.publish_view(model.name, statement)
    df = warehouse.spark.sql(statement)
    if model.materialization == Materialization.EPHEMERAL:
        return df
    if model.target:
        model.target.write(df)
        return model.target.read(warehouse.spark, like=df)
    table = warehouse.table(model.name)
    table.replace(df)
    return table.read()


def publish_class_models(
    facts: FactTable,
    dimension: Table,
    warehouse: Warehouse,
    models: Mapping[str, Materialization] = CLASS_MODELS,
) -> dict[str, DataFrame]:
    """Publish ``<class>_model`` per asset class, with class and ticker before the mart columns."""
    return {
        asset_class: publish_model(
            facts,
            dimension,
            warehouse,
            Model(
                f"{asset_class}_model",
                [asset_class],
                materialization,
                leading=["asset_class", "ticker"],
            ),
        )
        for asset_class, materialization in models.items()
    }
