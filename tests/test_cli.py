"""End-to-end tests of the CLI commands, invoked as a scheduler would invoke them."""

import uuid
from datetime import date

import pytest

from quotemill.cli import main
from quotemill.registry import get_report_queries
from quotemill.schemas import RAW_PRICES
from quotemill.sources.datasets import MissingTableError, read_table
from quotemill.sources.dimension_csv import write_dimension_csv
from tests.builders import january, landed, collect_sorted_rows, write_parquet


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    """Return a CLI runner that expands uppercase placeholders into common option groups."""
    database = f"market_{uuid.uuid4().hex}"
    option_groups = {
        "PROVIDER": f"--provider {odd_dir}/provider_bars.parquet UNIVERSE",
        "UNIVERSE": f"--universe {odd_dir}/asset_universe.parquet",
        "LANDING": f"--landing {tmp_path}/landing",
        "TABLES": f"--warehouse {tmp_path}/tables --database {database}",
        "CSV": f"--dimension-csv {tmp_path}/assets",
    }
    write_dimension_csv(read_table(spark, odd_dir, "ref_assets"), f"{tmp_path}/assets")

    def run_command(command):
        for placeholder, options in option_groups.items():
            command = command.replace(placeholder, options)
        main(command.split())
        return lambda table: spark.table(f"{database}.{table}")

    return run_command


def test_daily_run_matches_individual_stages(spark, run, tmp_path, capsys):
    run(
        f"backfill PROVIDER LANDING --run-date 2026-05-28 --skipped-report {tmp_path}/skipped"
    )
    assert "ingestion_date=2026-05-28/load_kind=historical" in capsys.readouterr().out
    assert ("UNLISTED", "unclassified") in collect_sorted_rows(
        spark.read.csv(f"{tmp_path}/skipped", header=True), "ticker", "reason"
    )
    run("catch-up PROVIDER LANDING --first-day 2026-05-29 --run-date 2026-06-01")
    run("daily-run PROVIDER LANDING TABLES CSV --run-date 2026-06-01")

    run("load PROVIDER LANDING --run-date 2026-06-01")
    run("merge LANDING TABLES --facts merged")
    run("seed TABLES CSV")
    table = run(f"publish TABLES --facts merged --mart staged --target {tmp_path}/mart")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/mart")
    ) == collect_sorted_rows(table("staged"))
    assert (
        collect_sorted_rows(table("staged"))
        == collect_sorted_rows(table("crypto_prices"))
        != []
    )


def test_journal_withdraw_land_feeds_and_publish_model_commands(
    spark, run, odd_dir, tmp_path
):
    run("backfill PROVIDER LANDING --run-date 2026-05-28")
    run("catch-up PROVIDER LANDING --first-day 2026-06-01 --run-date 2026-06-02")
    run(f"journal LANDING --save-to {tmp_path}/journal")
    unlisted_df = spark.read.parquet(f"{tmp_path}/journal").filter(
        "ticker = 'UNLISTED'"
    )
    assert ("historical", "unclassified") in collect_sorted_rows(
        unlisted_df, "load_kind", "outcome"
    )

    run("merge LANDING TABLES")
    run("seed TABLES CSV")
    table = run(
        "publish-model TABLES --model shown --stored-as view --asset-classes crypto etf"
    )
    count_before = table("shown").count()
    run("withdraw LANDING TABLES --ingestion-date 2026-05-28 --load-kind historical")
    assert table("shown").count() < count_before

    run(
        f"land-feeds --input {odd_dir}/feed_lines.parquet UNIVERSE LANDING TABLES --table fed"
    )
    assert (
        not table("fed_unlisted").isEmpty()
        and "source" in table("asset_prices").columns
    )
    target_args = f"--target {tmp_path}/out --target-format csv --target-options header=true sep=;"
    run(
        f"publish-model TABLES --model outside --asset-classes crypto etf {target_args}"
    )
    published_df = spark.read.csv(f"{tmp_path}/out", header=True, sep=";")
    assert published_df.columns == table("shown").columns
    assert published_df.count() == table("shown").count()


def test_maintenance_commands(run, odd_dir, tmp_path, capsys):
    run(f"load-panels --input {odd_dir}/panel_files.parquet UNIVERSE LANDING")
    run("validate LANDING TABLES --table checked")
    run(f"compact LANDING --output {tmp_path}/archives")
    archive_path = capsys.readouterr().out.splitlines()[-1]
    run(f"rebuild --landing {tmp_path}/new_landing --archive {archive_path} TABLES")
    run("seed TABLES CSV")
    run(f"merge-edits --input {odd_dir}/ref_asset_edits.parquet TABLES")
    run(
        f"write-history --input {odd_dir}/ref_asset_edits.parquet TABLES --table history"
    )
    feed_args = f"--input {odd_dir}/feed_lines.parquet --line-format csv"
    table = run(f"ingest-feed {feed_args} TABLES --table fed")
    for name in ("checked", "asset_prices", "ref_assets", "history", "fed"):
        assert not table(name).isEmpty()


def test_ingests_deliveries_from_text_files(spark, run, tmp_path):
    # The prices and the malformed line are synthetic test data.
    panel = "Date,TWIN__Close,TWIN__Adj Close,BBB.DE__Close,ONE__Close\n2026-05-01,10,5,7,\n"
    (tmp_path / "panel.csv").write_text(panel)
    (tmp_path / "lists.csv").write_text(
        "ticker,asset_class\nTWIN,etf\nBBB.DE,etf\nONE,etf\n"
    )
    (tmp_path / "feed.csv").write_text("a,2026-05-01,1,1,1,2,9\ncut,off\n")

    run(
        f"load-panels --input {tmp_path}/panel.csv --delivered-on 2026-05-02 UNIVERSE LANDING"
    )
    wide_args = f"--provider {tmp_path}/panel.csv --universe {tmp_path}/lists.csv --format csv --wide"
    run(f"load {wide_args} --run-date 2026-05-03 LANDING")
    landed_df = spark.read.parquet(f"{tmp_path}/landing")
    assert (
        collect_sorted_rows(landed_df, "ticker", "close")
        == [("BBB.DE", 7)] * 2 + [("TWIN", 5)] * 2
    )

    feed_args = (
        f"--input {tmp_path}/feed.csv --delivered-on 2026-05-02 --line-format csv"
    )
    feed_df = run(f"ingest-feed {feed_args} TABLES --table fed")("fed")
    assert collect_sorted_rows(feed_df, "outcome", "close", "line") == [
        ("accepted", 2, None),
        ("quarantined", None, "cut,off"),
    ]


def test_reports_are_published_from_stored_tables(spark, run, odd_dir):
    storage_args = f"LANDING --archive {odd_dir}/raw_prices.parquet TABLES"
    run(f"rebuild {storage_args}")
    run("seed TABLES CSV")
    run("publish TABLES")
    run("check TABLES")
    report_names = ("latest_snapshot", "batch_audit", "calendar_gaps")
    table = run(
        f"report --reports {' '.join(report_names)} {storage_args} --more-data {odd_dir}"
    )
    for name in report_names:
        assert collect_sorted_rows(table(name)) == collect_sorted_rows(
            get_report_queries()[name](spark, odd_dir)
        )

    with pytest.raises(MissingTableError, match="market_holidays"):
        run(f"report --reports calendar_gaps {storage_args}")
    with pytest.raises(SystemExit, match="asset_prices is none of the choices"):
        run(f"report --reports asset_prices {storage_args}")


def test_streaming_commands(spark, run, odd_dir, tmp_path):
    read_table(spark, odd_dir, "intraday_bars").write.parquet(f"{tmp_path}/feed")
    input_arg = f"--input {tmp_path}/feed"
    checkpoint_arg = f"--checkpoint {tmp_path}/progress"
    run("backfill PROVIDER LANDING --run-date 2026-06-03")
    run("seed TABLES CSV")
    run(f"watch LANDING TABLES {checkpoint_arg}/facts")
    run(f"watch-indicators LANDING TABLES --table board {checkpoint_arg}/board")
    run(f"land-feed {input_arg} --output {tmp_path}/landed {checkpoint_arg}/landed")
    run(
        f"alert {input_arg} LANDING TABLES --table closes --output {tmp_path}/alerts {checkpoint_arg}/alerts"
    )
    table = run(
        f"follow-feed --kind daily-bars {input_arg} TABLES --table days {checkpoint_arg}/days"
    )
    assert not any(table(name).isEmpty() for name in ("crypto_prices", "board", "days"))
    for output_dir in ("landed", "alerts"):
        assert not spark.read.parquet(f"{tmp_path}/{output_dir}").isEmpty()


def test_named_queries(spark, run, odd_dir, tmp_path, capsys):
    run("list-queries")
    assert "max_drawdown" in capsys.readouterr().out
    run(f"query --name listed_symbols --data {odd_dir} --save-to {tmp_path}/result")
    assert ("TWIN", "etf") in collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/result")
    )
    early_run_args = (
        f"--run-date 2026-01-21 --benchmark TWIN --save-to {tmp_path}/early"
    )
    run(f"query --name trailing_returns --data {odd_dir} {early_run_args}")
    assert max(
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/early"), "end_date")
    ) == (
        date(2026, 1, 20),
    )
    with pytest.raises(SystemExit, match="nothing is none of the choices"):
        run(f"query --name nothing --data {odd_dir}")


def test_sync_prints_changed_batches(run, tmp_path, capsys):
    (tmp_path / "flat").mkdir()
    write_parquet(
        tmp_path / "flat/2024-01-02.parquet", RAW_PRICES, [landed("A", january(1), 5.0)]
    )
    table = run(f"sync --flat-folder {tmp_path}/flat LANDING TABLES --facts synced")
    assert capsys.readouterr().out == "added incremental 2024-01-02\n"
    assert collect_sorted_rows(table("synced"), "ticker", "close") == [("A", 5)]
