"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.defaults import HISTORY_START, LOOKBACK_DAYS
from quotemill.plans import (
    daily,
    dimension,
    facts,
    feeds,
    loads,
    marts,
    reports,
    upkeep,
)
from quotemill.plans.merge import MergedFacts
from quotemill.plans.sync import sync_flat_folder
from quotemill.registry import Query, get_all_queries, get_report_queries, bind_settings
from quotemill.schemas import HISTORICAL, INCREMENTAL
from quotemill.session import build_session
from quotemill.sources.datasets import read_files, read_input_tables, stream_files
from quotemill.sources.feeds import LINE_PARSERS, read_feed_files
from quotemill.sources.landing import Batch, Landing
from quotemill.sources.panels import split_panel_lines, read_panel_lines
from quotemill.sources.provider import Provider
from quotemill.sources.tables import Table, Warehouse
from quotemill.streaming import boards, by_hour, records
from quotemill.streaming.refresh import refresh_on_arrival
from quotemill.streaming.sinks import CLEANUP_INTERVAL_SECONDS, StreamRun

FEED_TABLES = {
    "daily-bars": by_hour.maintain_daily_bars,
    "sliding-volume": by_hour.maintain_sliding_volume,
    "sessions": by_hour.maintain_sessions,
    "source-comparison": by_hour.maintain_comparison,
    "latest-prices": boards.maintain_latest_prices,
}

_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "provider": {"required": True, "help": "the delivered bars"},
    "universe": {"required": True, "help": "the symbol lists"},
    "format": {
        "default": "parquet",
        "choices": ("parquet", "csv", "json"),
        "help": "of those two",
    },
    "wide": {"action": "store_true", "help": "the bars have columns TICKER__Field"},
    "tickers": {"nargs": "+", "help": "load only these"},
    "skipped-report": {"help": "new folder for a CSV report of the skipped tickers"},
    "run-date": {"required": True, **_DATE_ARG_KWARGS},
    "start-date": {"default": HISTORY_START, **_DATE_ARG_KWARGS},
    "first-day": {
        "required": True,
        "help": "first day on which a load was due",
        **_DATE_ARG_KWARGS,
    },
    "as-of": {"help": "ignore loads after this day", **_DATE_ARG_KWARGS},
    "report-date": {
        "help": "the last day that counts; by default that before --run-date",
        **_DATE_ARG_KWARGS,
    },
    "benchmark": {"help": "the ticker that others are compared with"},
    "lookback-days": {"default": LOOKBACK_DAYS, "type": int},
    "landing": {"required": True, "help": "the landing folder"},
    "archive": {"help": "earlier loads to read with it, such as a compacted folder"},
    "flat-folder": {
        "required": True,
        "help": "another loader's folder with a file per load",
    },
    "buckets": {
        "type": int,
        "help": "of a newly stored fact table; by default to suit its size",
    },
    "warehouse": {"required": True, "help": "the folder of the tables"},
    "database": {"default": "market"},
    "facts": {"default": "asset_prices", "help": "name of the fact table"},
    "dimension": {"default": "ref_assets", "help": "name of the dimension table"},
    "mart": {"default": "crypto_prices", "help": "name of the mart table"},
    "table": {"required": True, "help": "name of the table to write"},
    "asset-class": {"default": "crypto", "choices": schemas.ASSET_CLASSES},
    "dimension-csv": {"required": True, "help": "the dimension as CSV with a header"},
    "input": {"required": True, "help": "Parquet files to read"},
    "output": {"required": True, "help": "the folder to write to"},
    "delivered-on": {
        "help": "read --input as text files that came on this day",
        **_DATE_ARG_KWARGS,
    },
    "line-format": {"required": True, "choices": tuple(LINE_PARSERS)},
    "kind": {"required": True, "choices": tuple(FEED_TABLES)},
    "ingestion-date": {
        "required": True,
        "help": "the run date of the load",
        **_DATE_ARG_KWARGS,
    },
    "load-kind": {"required": True, "choices": (HISTORICAL, INCREMENTAL)},
    "model": {"required": True, "help": "name of the reporting model"},
    "asset-classes": {
        "default": ["crypto"],
        "nargs": "+",
        "choices": schemas.ASSET_CLASSES,
    },
    "stored-as": {
        "default": "table",
        "choices": tuple(map(str, marts.Materialization)),
    },
    "target": {"help": "a fixed folder for the table, which any reader can open"},
    "target-format": {"default": "parquet", "help": "any of Spark's formats"},
    "target-options": {"default": [], "nargs": "+", "metavar": "KEY=VALUE"},
    "checkpoint": {"required": True, "help": "where the stream keeps its progress"},
    "interval": {
        "help": "keep running, such as '1 minute'; by default stop when all is handled"
    },
    "sweep-seconds": {
        "type": int,
        "default": CLEANUP_INTERVAL_SECONDS,
        "help": "with --interval, how often a watcher looks for deleted and overwritten files",
    },
    "data": {"required": True, "help": "folder with the input tables as NAME.parquet"},
    "name": {"required": True, "help": "as shown by list-queries"},
    "reports": {
        "required": True,
        "nargs": "+",
        "metavar": "NAME",
        "help": "see list-queries",
    },
    "more-data": {"help": "folder with further input tables as NAME.parquet"},
    "save-to": {
        "help": "new folder for the result as Parquet; by default show its first rows"
    },
}

_LANDING_OPTIONS = ("landing", "archive")
_LOAD_OPTIONS = (
    "provider",
    "universe",
    "format",
    "wide",
    "tickers",
    "run-date",
    *_LANDING_OPTIONS,
)
_WAREHOUSE_OPTIONS = ("warehouse", "database")
_TABLE_OPTIONS = (*_WAREHOUSE_OPTIONS, "facts", "dimension", "mart")
_TARGET_OPTIONS = ("target", "target-format", "target-options")
_STREAM_OPTIONS = ("checkpoint", "interval", "sweep-seconds")
_QUERY_OPTIONS = ("run-date?", "report-date", "benchmark")


class Job:
    """A command's parsed arguments and the library objects built from them."""

    def __init__(self, args: argparse.Namespace):
        self.args = args

    @property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session(self.args.master)

    @property
    def provider(self) -> Provider:
        args = self.args
        return Provider(
            self.spark,
            args.provider,
            args.universe,
            args.format,
            args.tickers,
            args.wide,
        )

    @property
    def landing(self) -> Landing:
        return Landing(self.spark, self.args.landing, self.args.archive)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.database, self.args.warehouse)

    @property
    def table(self) -> Table:
        return self.warehouse.table(self.args.table)

    @property
    def tables(self) -> daily.MarketTables:
        args = self.args
        return daily.MarketTables.within(
            self.warehouse, args.facts, args.dimension, args.mart
        )

    @property
    def target(self) -> marts.Target | None:
        args = self.args
        options = dict(option.split("=", 1) for option in args.target_options)
        return (
            marts.Target(args.target, args.target_format, options)
            if args.target
            else None
        )

    @property
    def stream_run(self) -> StreamRun:
        return StreamRun(
            self.args.checkpoint, self.args.interval, self.args.sweep_seconds
        )

    @property
    def live_feed(self) -> DataFrame:
        return stream_files(self.spark, self.args.input, schemas.INTRADAY_BARS)

    @property
    def feed_lines(self) -> DataFrame:
        args = self.args
        if args.delivered_on:
            if not args.line_format:
                raise SystemExit("Text files need a --line-format.")
            return read_feed_files(
                self.spark, args.input, args.line_format, args.delivered_on
            )
        lines = self.read_input(schemas.FEED_LINES)
        return (
            lines.filter(lines.file_format == args.line_format)
            if args.line_format
            else lines
        )

    def read_input(self, schema: str) -> DataFrame:
        return read_files(self.spark, self.args.input, schema)

    def find(self, name: str, queries: Mapping[str, Query]) -> Query:
        """Look up a query by name and bind the date and benchmark arguments to it."""
        if name not in queries:
            raise SystemExit(f"{name} is none of the choices; see list-queries.")
        run_date = self.args.run_date
        benchmark = self.args.benchmark
        report_date = self.args.report_date or (run_date and run_date - timedelta(1))
        settings = {
            "run_date": run_date,
            "report_date": report_date,
            "benchmark": benchmark,
        }
        overrides = {key: value for key, value in settings.items() if value is not None}
        return bind_settings(queries[name], overrides)

    def hand_over(self, df: DataFrame) -> None:
        if self.args.save_to:
            df.write.parquet(self.args.save_to)
        else:
            df.show(truncate=False)

    def report_load(self, load_report: loads.LoadReport) -> None:
        if self.args.skipped_report:
            load_report.skipped.write.csv(self.args.skipped_report, header=True)
        print(*load_report.locations.values(), sep="\n")


Command = Callable[[Job], None]
_COMMANDS: dict[Command, Sequence[str]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    """Register a subcommand, using its docstring as help. A ``?`` suffix makes a flag optional."""

    def register(function: Command) -> Command:
        _COMMANDS[function] = options
        return function

    return register


@command(
    *_LOAD_OPTIONS, "lookback-days", "skipped-report", "dimension-csv", *_TABLE_OPTIONS
)
def daily_run(job: Job) -> None:
    """Ingest the latest bars, rebuild the facts, load the dimension and publish the crypto mart."""
    args = job.args
    job.report_load(
        daily.run_daily(
            job.provider,
            args.dimension_csv,
            job.landing,
            job.tables,
            args.run_date,
            args.lookback_days,
        )
    )


@command(*_LOAD_OPTIONS, "start-date", "skipped-report")
def backfill(job: Job) -> None:
    """Ingest all bars from the start date up to the run date."""
    args = job.args
    job.report_load(
        loads.backfill(job.provider, job.landing, args.run_date, args.start_date)
    )


@command(*_LOAD_OPTIONS, "lookback-days", "skipped-report")
def load(job: Job) -> None:
    """Ingest the bars in the lookback window before the run date."""
    args = job.args
    job.report_load(
        loads.daily_load(job.provider, job.landing, args.run_date, args.lookback_days)
    )


@command(*_LOAD_OPTIONS, "first-day", "lookback-days")
def catch_up(job: Job) -> None:
    """Run the daily loads that were missed before the run date."""
    args = job.args
    last_day = args.run_date - timedelta(1)
    loads.catch_up(
        job.provider, job.landing, args.first_day, last_day, args.lookback_days
    )


@command("input", "delivered-on", "universe", *_LANDING_OPTIONS, "skipped-report")
def load_panels(job: Job) -> None:
    """Ingest wide-format downloads as one batch per delivery date."""
    args = job.args
    if args.delivered_on:
        lines = read_panel_lines(job.spark, args.input, args.delivered_on)
    else:
        lines = split_panel_lines(job.read_input(schemas.PANEL_FILES))
    universe = read_files(job.spark, args.universe, schemas.ASSET_UNIVERSE)
    job.report_load(loads.load_panels(lines, universe, job.landing))


@command("input", "delivered-on", "line-format", *_WAREHOUSE_OPTIONS, "table")
def ingest_feed(job: Job) -> None:
    """Parse JSON or CSV feed lines and quarantine the invalid ones."""
    feeds.ingest_feeds(job.feed_lines, job.table)


@command(
    "input",
    "delivered-on",
    "line-format?",
    "universe",
    *_LANDING_OPTIONS,
    *_TABLE_OPTIONS,
    "table",
)
def land_feeds(job: Job) -> None:
    """Ingest feed lines into --table and rebuild the facts, filling gaps with the feed bars."""
    universe = read_files(job.spark, job.args.universe, schemas.ASSET_UNIVERSE)
    unlisted = feeds.land_feeds(
        job.feed_lines, universe, job.landing, job.table, job.tables.facts
    )
    job.warehouse.table(f"{job.args.table}_unlisted").replace(unlisted)


@command(*_LANDING_OPTIONS, "save-to")
def journal(job: Job) -> None:
    """Show the outcome of each load for each ticker."""
    job.hand_over(job.landing.read_journal())


@command(*_LANDING_OPTIONS, "save-to")
def inventory(job: Job) -> None:
    """Count the landed files by layout and column types, and list any unreadable files."""
    job.hand_over(job.landing.inventory())


@command(*_LANDING_OPTIONS, *_TABLE_OPTIONS, "as-of")
def rebuild(job: Job) -> None:
    """Rebuild the fact table from all landed batches."""
    facts.rebuild_facts(job.landing, job.tables.facts, job.args.as_of)


@command(*_LANDING_OPTIONS, *_TABLE_OPTIONS, "as-of", "buckets")
def merge(job: Job) -> None:
    """Incrementally merge new loads into the fact table."""
    merger = MergedFacts(job.landing, job.tables.facts, buckets=job.args.buckets)
    merger.merge_new_loads(job.args.as_of)


@command("flat-folder", "landing", *_TABLE_OPTIONS)
def sync(job: Job) -> None:
    """Sync the files that another loader added, overwrote or deleted, and merge the facts."""
    changes = sync_flat_folder(job.args.flat_folder, job.args.landing, job.tables.facts)
    for change_type, batches in changes._asdict().items():
        for ingestion_date, load_kind in batches:
            print(change_type, load_kind, ingestion_date)


@command("ingestion-date", "load-kind", *_LANDING_OPTIONS, *_TABLE_OPTIONS)
def withdraw(job: Job) -> None:
    """Remove a bad load from the landing folder and roll back its changes to the fact table."""
    batch = Batch(job.args.ingestion_date, job.args.load_kind)
    MergedFacts(job.landing, job.tables.facts).withdraw(batch)


@command("dimension-csv", *_TABLE_OPTIONS)
def seed(job: Job) -> None:
    """Overwrite the dimension table from CSV."""
    dimension.seed_dimension(job.args.dimension_csv, job.tables.dimension)


@command("input", *_TABLE_OPTIONS)
def merge_edits(job: Job) -> None:
    """Apply edits to the dimension table."""
    dimension.merge_edits(job.read_input(schemas.REF_ASSET_EDITS), job.tables.dimension)


@command("input", *_WAREHOUSE_OPTIONS, "table")
def write_history(job: Job) -> None:
    """Build a version history table from dimension edits."""
    dimension.write_history(job.read_input(schemas.REF_ASSET_EDITS), job.table)


@command(*_TABLE_OPTIONS, "asset-class", *_TARGET_OPTIONS)
def publish(job: Job) -> None:
    """Rebuild one asset class's mart from the stored tables and export it to --target if set."""
    tables = job.tables
    marts.publish_mart(*tables, job.args.asset_class)
    if job.target:
        job.target.write(tables.mart.read())


@command("model", "asset-classes", "stored-as", *_TARGET_OPTIONS, *_TABLE_OPTIONS)
def publish_model(job: Job) -> None:
    """Publish a reporting model as a table, optionally exported to --target, or as a view."""
    args, (fact_table, dimension_table, _) = job.args, job.tables
    model = marts.Model(args.model, args.asset_classes, args.stored_as, job.target)
    model_df = marts.publish_model(fact_table, dimension_table, job.warehouse, model)
    if args.stored_as == marts.Materialization.EPHEMERAL:
        model_df.show(truncate=False)


@command(*_TABLE_OPTIONS, "asset-class")
def check(job: Job) -> None:
    """Run data quality checks on the fact, dimension and mart tables, and fail on violations."""
    reports.verify_tables(job.tables, job.args.asset_class)


@command("reports", *_QUERY_OPTIONS, *_LANDING_OPTIONS, *_TABLE_OPTIONS, "more-data")
def report(job: Job) -> None:
    """Publish named reports as tables, using the stored facts and dimension if they exist."""
    args = job.args
    queries = {name: job.find(name, get_report_queries()) for name in args.reports}
    inputs = read_input_tables(job.spark, args.more_data) if args.more_data else {}
    inputs |= {"raw_prices": job.landing.read()} | reports.read_report_inputs(
        job.tables
    )
    reports.publish_reports(queries, inputs, job.warehouse)


@command(*_LANDING_OPTIONS, "output")
def compact(job: Job) -> None:
    """Compact the landing folder and print the path to pass as --archive in later runs."""
    print(upkeep.compact_landing(job.landing, job.args.output))


@command(*_LANDING_OPTIONS, *_WAREHOUSE_OPTIONS, "table")
def validate(job: Job) -> None:
    """Validate every landed row and store it as accepted or quarantined."""
    upkeep.validate_landing(job.landing, job.table)


@command(*_LANDING_OPTIONS, *_TABLE_OPTIONS, *_STREAM_OPTIONS)
def watch(job: Job) -> None:
    """Refresh the fact table and the crypto mart as batches arrive."""
    refresh_on_arrival(job.landing, job.tables, job.stream_run)


@command(*_LANDING_OPTIONS, *_WAREHOUSE_OPTIONS, "table", *_STREAM_OPTIONS)
def watch_indicators(job: Job) -> None:
    """Update each ticker's latest indicators as batches arrive."""
    boards.maintain_latest_indicators(job.landing, job.table, job.stream_run)


@command("input", "output", *_STREAM_OPTIONS)
def land_feed(job: Job) -> None:
    """Ingest the live feed of intraday bars with exactly-once semantics."""
    folder = records.intraday_folder(job.spark, job.args.output)
    records.land_intraday(job.live_feed, folder, job.stream_run)


@command("kind", "input", *_WAREHOUSE_OPTIONS, "table", *_STREAM_OPTIONS)
def follow_feed(job: Job) -> None:
    """Maintain a table derived from the live feed."""
    FEED_TABLES[job.args.kind](job.live_feed, job.table, job.stream_run)


@command(
    "input", "output", *_LANDING_OPTIONS, *_WAREHOUSE_OPTIONS, "table", *_STREAM_OPTIONS
)
def alert(job: Job) -> None:
    """Write an alert for each live price far from the last daily close, stored in --table."""
    records.raise_price_alerts(
        job.live_feed,
        job.landing,
        job.table,
        records.alert_folder(job.spark, job.args.output),
        job.stream_run,
    )


@command("name", "data", *_QUERY_OPTIONS, "save-to")
def query(job: Job) -> None:
    """Run a named query on a data folder."""
    job.hand_over(job.find(job.args.name, get_all_queries())(job.spark, job.args.data))


@command()
def list_queries(job: Job) -> None:
    """List the named queries and their descriptions."""
    report_queries = get_report_queries()
    for name, function in sorted(get_all_queries().items()):
        kind = "report" if name in report_queries else "job"
        print(f"{name:32}{kind:8}{inspect.getdoc(function)}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quotemill", description="Market data jobs on Spark."
    )
    parser.add_argument("--master", help="Spark master, such as local[8]")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function, options in _COMMANDS.items():
        name = function.__name__.replace("_", "-")
        summary = function.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=function)
        for option in options:
            flag = option.removesuffix("?")
            overrides = {} if flag == option else {"required": False}
            subparser.add_argument(f"--{flag}", **_OPTIONS[flag] | overrides)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run one command. Job errors propagate and terminate the process."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    args.run(Job(args))
