"""Individual steps of the daily pipeline, for debugging where a row was changed or dropped."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from quotemill.defaults import HISTORY_START, LOOKBACK_DAYS, RUN_DATE
from quotemill.functions import days, tickers, values
from quotemill.operators import bars, indicators, ingest, marts
from quotemill.operators.joins import prepare_lookup_table
from quotemill.plans import loads
from quotemill.schemas import INCREMENTAL
from quotemill.sources.datasets import read_table, table_path
from quotemill.sources.landing import Landing
from quotemill.sources.panels import parse_header_columns, split_panel_lines
from quotemill.sources.provider import Provider
from quotemill.sources.tables import Warehouse


def delivered_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw provider bars."""
    return Provider.of_data_folder(spark, data_dir).bars()


def listed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols to load, each resolved to a single asset class."""
    return ingest.get_ticker_classes(
        Provider.of_data_folder(spark, data_dir).universe()
    )


def panel_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker and normalized field name for each column of the wide-format files."""
    return parse_header_columns(
        split_panel_lines(read_table(spark, data_dir, "panel_files"))
    ).drop("file_size")


def bars_in_backfill_range(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the provider bars within the backfill date range for ``run_date``."""
    return ingest.filter_date_range(
        delivered_bars(spark, data_dir), HISTORY_START, run_date
    )


def typed_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider bars cast to the landing schema types."""
    renamed = ingest.normalize_column_names(delivered_bars(spark, data_dir))
    return ingest.coerce_landing_types(renamed)


def adjusted_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider bars with prices rescaled to the adjusted close."""
    return ingest.adjust_prices(typed_delivery(spark, data_dir))


def stamped_delivery(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the adjusted bars tagged with the ingestion date."""
    return ingest.tag_ingestion_date(adjusted_delivery(spark, data_dir), run_date)


def classified_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjusted bars of listed symbols, joined to their asset class."""
    classes = prepare_lookup_table(listed_symbols(spark, data_dir))
    return ingest.join_asset_class(adjusted_delivery(spark, data_dir), classes)


def delivery_of_tickers_with_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all adjusted bars, including empty ones, for tickers with at least one value."""
    adjusted = adjusted_delivery(spark, data_dir)
    screened = ingest.screen_tickers(adjusted, listed_symbols(spark, data_dir))
    empty_tickers = prepare_lookup_table(screened.filter(col("reason") == "empty"))
    return adjusted.join(empty_tickers, "ticker", "left_anti")


def tickers_skipped_by_backfill(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the symbols that a full backfill skips, with the reason for each."""
    history = ingest.prepare_adjusted_bars(
        delivered_bars(spark, data_dir), HISTORY_START, run_date
    )
    return ingest.skipped(
        ingest.screen_tickers(history, listed_symbols(spark, data_dir))
    )


def daily_batch(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the rows the daily load would write, without writing them."""
    start_date = run_date - timedelta(LOOKBACK_DAYS)
    recent = ingest.prepare_adjusted_bars(
        delivered_bars(spark, data_dir), start_date, run_date
    )
    valid_tickers = prepare_lookup_table(
        ingest.kept(ingest.screen_tickers(recent, listed_symbols(spark, data_dir)))
    )
    return ingest.build_landing_rows(
        ingest.tag_ingestion_date(recent, run_date), valid_tickers, INCREMENTAL
    )


def landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows from all backfills and daily loads."""
    return Landing(spark, table_path(data_dir, "raw_prices")).read()


def landed_rows_after_daily_load(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily load and return it with all earlier loads. Raise if the new load is empty."""
    landing = Landing.scratch(spark, archive=table_path(data_dir, "raw_prices"))
    loads.daily_load(Provider.of_data_folder(spark, data_dir), landing, run_date)
    return landing.read()


def rows_landed_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landed rows to a new landing zone, partitioned by batch, and read them back."""
    landing = Landing.scratch(spark)
    landing.write(landed_rows(spark, data_dir))
    return landing.read()


def landed_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed rows that are the input to a rebuild."""
    return landed_rows(spark, data_dir).agg(count("*").alias("row_count"))


def landed_rows_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed rows per asset class."""
    return (
        landed_rows(spark, data_dir)
        .groupBy("asset_class")
        .agg(count("*").alias("row_count"))
    )


def typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed rows cast to the fact table types."""
    return bars.cast_bars(landed_rows(spark, data_dir))


def rows_with_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed rows that have a close and are therefore eligible for the fact table."""
    return bars.cast_bars(bars.drop_missing_close(landed_rows(spark, data_dir)))


def winning_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed rows deduplicated by ticker and date, with their ingestion date."""
    return bars.clean_landed_bars(landed_rows(spark, data_dir))


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned prices before indicators are added."""
    return bars.clean_prices(landed_rows(spark, data_dir))


def stored_clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned prices to a table and read it back by name."""
    table = Warehouse.scratch(spark).table("clean_prices")
    table.replace(clean_prices(spark, data_dir))
    return spark.table(table.name)


def stored_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimension table and look it up by name, as a downstream job would."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table("ref_assets").replace(read_table(spark, data_dir, "ref_assets"))
    return warehouse.table("ref_assets").read()


def previous_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous close used to compute each fact's daily return."""
    returns = bars.with_returns(clean_prices(spark, data_dir))
    return returns.select(*bars.BAR_KEY, "close", "previous_close")


def facts_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the fact table, excluding load metadata and helper columns."""
    return indicators.build_facts(landed_rows(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily return per ticker and date."""
    return facts_preview(spark, data_dir).select(*bars.BAR_KEY, "daily_return")


def short_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 7-bar moving average per ticker and date."""
    return facts_preview(spark, data_dir).select(*bars.BAR_KEY, "ma_7")


def long_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-bar moving average per ticker and date."""
    return facts_preview(spark, data_dir).select(*bars.BAR_KEY, "ma_30")


def volatilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-bar rolling volatility per ticker and date."""
    return facts_preview(spark, data_dir).select(*bars.BAR_KEY, "volatility_30d")


def crypto_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts that feed the crypto mart."""
    return marts.filter_asset_class(facts_preview(spark, data_dir), "crypto")


def labelled_crypto_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the crypto facts to their sub-class. Duplicate dimension tickers fan out the rows."""
    dimension = read_table(spark, data_dir, "ref_assets")
    return marts.join_sub_class(crypto_facts(spark, data_dir), dimension)


def crypto_mart_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the crypto mart without writing anything."""
    return marts.select_mart_columns(labelled_crypto_facts(spark, data_dir))


def delivered_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider timestamp with the date it is truncated to."""
    day = days.to_day("date").alias("day")
    return delivered_bars(spark, data_dir).select("ticker", "date", day)


def load_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start date of each daily load's lookback window."""
    daily_rows = landed_rows(spark, data_dir).filter(col("load_kind") == INCREMENTAL)
    first_day = days.lookback_start("ingestion_date", LOOKBACK_DAYS).alias("first_day")
    return daily_rows.select("ingestion_date", first_day).distinct()


def batch_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch with its ingestion date formatted as in its directory name."""
    iso_date = days.format_iso_date("ingestion_date").alias("day_name")
    return (
        landed_rows(spark, data_dir)
        .select("load_kind", "ingestion_date", iso_date)
        .distinct()
    )


def weekday_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday name shown in the mart for each landed date."""
    dates = landed_rows(spark, data_dir).select("date").distinct()
    return dates.withColumn("day_of_week_name", days.weekday_name("date"))


def rounded_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each close with the rounded price shown in the mart. Very small prices round to 0."""
    close_price = values.round_price("close").alias("close_price")
    return clean_prices(spark, data_dir).select(*bars.BAR_KEY, "close", close_price)


def short_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the short name shown in the mart for each landed ticker."""
    landed_tickers = landed_rows(spark, data_dir).select("ticker").distinct()
    return landed_tickers.withColumn("ticker_short", tickers.ticker_short("ticker"))
