"""Batch jobs exposed as queries over a data directory.

The data directory is never modified. Each call uses a new scratch landing zone and warehouse, and
returns the output the job wrote there.
"""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quotemill.defaults import FIRST_DAILY_LOAD, RUN_DATE
from quotemill.operators.bars import BAR_KEY, clean_landed_bars
from quotemill.operators.indicators import with_indicators
from quotemill.plans import daily, dimension, facts, feeds, loads, marts, upkeep
from quotemill.plans.fact_table import FactTable
from quotemill.plans.marts import Materialization, Model, Target
from quotemill.plans.merge import MergedFacts
from quotemill.plans.quarantine import QUARANTINED, read_outcome
from quotemill.quality.published import check_tables
from quotemill.schemas import FACT_COLUMNS, INDICATOR_COLUMNS, VALUE_COLUMNS
from quotemill.session import new_scratch_path
from quotemill.sources.datasets import read_table, table_path
from quotemill.sources.landing import Landing
from quotemill.sources.panels import split_panel_lines
from quotemill.sources.provider import Provider
from quotemill.sources.tables import Warehouse


def _open_landing(spark: SparkSession, data_dir: str) -> Landing:
    return Landing(spark, table_path(data_dir, "raw_prices"))


def _create_scratch_landing(spark: SparkSession, data_dir: str) -> Landing:
    return Landing.scratch(spark, archive=table_path(data_dir, "raw_prices"))


def _create_scratch_fact_table(spark: SparkSession) -> FactTable:
    return FactTable(Warehouse.scratch(spark), "asset_prices")


def _build_facts_and_dimension(
    warehouse: Warehouse, data_dir: str
) -> daily.MarketTables:
    tables = daily.MarketTables.within(warehouse)
    facts.rebuild_facts(_open_landing(warehouse.spark, data_dir), tables.facts)
    tables.dimension.replace(read_table(warehouse.spark, data_dir, "ref_assets"))
    return tables


def load_historical(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backfill the adjusted bars of all listed symbols and return the landed batch."""
    landing = Landing.scratch(spark)
    report = loads.backfill(Provider.of_data_folder(spark, data_dir), landing, run_date)
    return landing.read_batches(report.batches)


def load_incremental(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily load and return the landed batch."""
    landing = Landing.scratch(spark)
    report = loads.daily_load(
        Provider.of_data_folder(spark, data_dir), landing, run_date
    )
    return landing.read_batches(report.batches)


def load_wide_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide-format files into bars, load them and return the landed batches."""
    landing = Landing.scratch(spark)
    lines = split_panel_lines(read_table(spark, data_dir, "panel_files"))
    universe = read_table(spark, data_dir, "asset_universe")
    return landing.read_batches(loads.load_panels(lines, universe, landing).batches)


def catch_up_missed_loads(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily loads missed before ``run_date`` and return the new batches."""
    landing = _create_scratch_landing(spark, data_dir)
    provider = Provider.of_data_folder(spark, data_dir)
    batches = loads.catch_up(
        provider, landing, FIRST_DAILY_LOAD, run_date - timedelta(1)
    )
    return landing.read_batches(batches)


def asset_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from all landed loads and return it."""
    table = _create_scratch_fact_table(spark)
    facts.rebuild_facts(_open_landing(spark, data_dir), table)
    return table.read()


def asset_prices_as_of(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 5, 1)
) -> DataFrame:
    """Return a point-in-time snapshot of the facts, including each row's ingestion date."""
    raw = facts.filter_landed_as_of(_open_landing(spark, data_dir).read(), as_of)
    return with_indicators(clean_landed_bars(raw)).select(
        *FACT_COLUMNS, "ingestion_date"
    )


def crypto_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact and dimension tables, then publish and return the crypto mart."""
    tables = _build_facts_and_dimension(Warehouse.scratch(spark), data_dir)
    marts.publish_mart(tables.facts, tables.dimension, tables.mart)
    return tables.mart.read()


def published_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the facts, dimension and crypto mart, and count failures per data quality check."""
    tables = _build_facts_and_dimension(Warehouse.scratch(spark), data_dir)
    marts.publish_mart(*tables)
    return check_tables(*(table.read() for table in tables))


def materialize_class_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one model per asset class (table, view and ephemeral) and return their union."""
    warehouse = Warehouse.scratch(spark)
    tables = _build_facts_and_dimension(warehouse, data_dir)
    models = marts.publish_class_models(tables.facts, tables.dimension, warehouse)
    return reduce(DataFrame.union, models.values())


def backfill_and_rebuild(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Add a backfill to the existing loads and return the rebuilt closes and indicators."""
    table = _create_scratch_fact_table(spark)
    provider = Provider.of_data_folder(spark, data_dir)
    daily.run_backfill(
        provider, _create_scratch_landing(spark, data_dir), table, run_date
    )
    return table.read().select(*BAR_KEY, "close", *INDICATOR_COLUMNS)


def upsert_asset_prices(
    spark: SparkSession, data_dir: str, built_through: date = date(2026, 5, 31)
) -> DataFrame:
    """Build the fact table up to ``built_through``, upsert each later load and return the table."""
    merger = MergedFacts(
        _open_landing(spark, data_dir), _create_scratch_fact_table(spark)
    )
    merger.merge_new_loads(through=built_through)
    for day in merger.waiting_days():
        merger.merge_new_loads(through=day)
    return merger.read()


def compact_raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed batches and return the compacted data."""
    archive = upkeep.compact_landing(
        _open_landing(spark, data_dir), new_scratch_path(spark)
    )
    return Landing(spark, archive).read()


def validate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed row against the price rules and return the quarantined rows."""
    table = Warehouse.scratch(spark).table("checked_bars")
    upkeep.validate_landing(_open_landing(spark, data_dir), table)
    return read_outcome(table, QUARANTINED)


def _ingest_feed_lines(
    spark: SparkSession, data_dir: str, file_format: str
) -> DataFrame:
    table = Warehouse.scratch(spark).table(f"{file_format}_feed_bars")
    lines = read_table(spark, data_dir, "feed_lines").filter(
        col("file_format") == file_format
    )
    feeds.ingest_feeds(lines, table)
    return table.read().select("line_id", *BAR_KEY, *VALUE_COLUMNS, "reject_reason")


def ingest_json_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON feed and return both accepted and quarantined records."""
    return _ingest_feed_lines(spark, data_dir, "json")


def ingest_csv_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV feed and return both accepted and quarantined records."""
    return _ingest_feed_lines(spark, data_dir, "csv")


def land_vendor_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the secondary provider feeds and return the facts with gaps filled from them."""
    warehouse = Warehouse.scratch(spark)
    table = FactTable(warehouse, "asset_prices")
    feed_table = warehouse.table("feed_bars")
    lines, universe = (
        read_table(spark, data_dir, n) for n in ("feed_lines", "asset_universe")
    )
    feeds.land_feeds(lines, universe, _open_landing(spark, data_dir), feed_table, table)
    return table.read().select(*BAR_KEY, "source", "close", *INDICATOR_COLUMNS)


def load_journal(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the backfill, daily load and catch-up, and return their per-ticker journal entries."""
    landing = _create_scratch_landing(spark, data_dir)
    provider = Provider.of_data_folder(spark, data_dir)
    loads.run_due_loads(provider, landing, FIRST_DAILY_LOAD, run_date)
    return landing.read_journal()


def publish_reporting_layer(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rebuild the facts three times and return the union of a downstream table and view.

    The table is republished after each rebuild, while the view is created only once.
    """
    warehouse = Warehouse.scratch(spark)
    landing = _open_landing(spark, data_dir)
    fact_table, dim_table, _ = daily.MarketTables.within(warehouse)
    dim_table.replace(read_table(spark, data_dir, "ref_assets"))
    table_model = Model(
        "crypto_report",
        ["crypto"],
        Materialization.TABLE,
        Target(new_scratch_path(spark)),
    )
    view_model = Model("other_report", ["stock", "etf"], Materialization.VIEW)
    published = {}
    for as_of in (run_date - timedelta(3), run_date - timedelta(2), None):
        facts.rebuild_facts(landing, fact_table, as_of)
        published["table"] = marts.publish_model(
            fact_table, dim_table, warehouse, table_model
        )
        if "view" not in published:
            published["view"] = marts.publish_model(
                fact_table, dim_table, warehouse, view_model
            )
    published["view"] = spark.table(f"{warehouse.database}.{view_model.name}")
    tagged_dfs = (
        df.select(lit(kind).alias("model"), "*") for kind, df in published.items()
    )
    return reduce(DataFrame.union, tagged_dfs)


def merge_ref_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimension table, merge the pending edits into it and return it."""
    table = Warehouse.scratch(spark).table("ref_assets")
    table.replace(read_table(spark, data_dir, "ref_assets"))
    dimension.merge_edits(read_table(spark, data_dir, "ref_asset_edits"), table)
    return table.read()


def ref_assets_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of the dimension and return it."""
    history = Warehouse.scratch(spark).table("ref_assets_history")
    dimension.write_history(read_table(spark, data_dir, "ref_asset_edits"), history)
    return history.read()


def refresh_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the latest day's loads onto the previous day's facts and return the changes."""
    raw = _open_landing(spark, data_dir).read()
    latest_date = raw.agg(F.max("ingestion_date")).first()[0] or RUN_DATE
    landing = _create_scratch_landing(spark, data_dir)
    table = _create_scratch_fact_table(spark)
    facts.rebuild_facts(landing, table, as_of=latest_date - timedelta(1))
    landing.write(raw.filter(col("ingestion_date") == latest_date))
    return facts.refresh_facts(landing, table)
