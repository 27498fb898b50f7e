"""Test loading third-party files and feeds into the fact table, and publishing mart models."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotemill.operators.ingest import normalize_column_names, undo_later_adjustments
from quotemill.operators.marts import build_class_mart
from quotemill.plans.daily import MarketTables
from quotemill.plans.facts import rebuild_facts
from quotemill.plans.feeds import ingest_feeds, land_feeds
from quotemill.plans.marts import Materialization, Model, Target, publish_model
from quotemill.plans.merge import MergedFacts
from quotemill.plans.quarantine import QUARANTINED, read_outcome
from quotemill.schemas import (
    ASSET_UNIVERSE,
    FEED_LINES,
    INCREMENTAL,
    RAW_PRICES,
    REF_ASSETS,
)
from quotemill.sources.landing import Batch, Landing
from tests.builders import (
    make_arrow_table,
    make_df,
    january,
    landed,
    make_raw_df,
    collect_sorted_rows,
)

JSON_BAR_TEMPLATE = '{"symbol":"A","date":"2024-01-01","quote":{"close":1%s}}'


def feed_lines(spark, *lines):
    """Build a DataFrame from ``(delivery day, format, text)`` tuples, with sequential line IDs."""
    records = (
        {
            "line_id": line_id,
            "delivered_on": january(day),
            "file_format": fmt,
            "line": line,
        }
        for line_id, (day, fmt, line) in enumerate(lines)
    )
    return make_df(spark, FEED_LINES, records)


def test_reject_reasons_for_parser_edge_cases(spark, warehouse):
    cases = [
        ("json", JSON_BAR_TEMPLATE % "" + '],"x":[', "malformed"),
        ("json", JSON_BAR_TEMPLATE % "" + '],"complete":true}', "malformed"),
        ("json", JSON_BAR_TEMPLATE % "" + ',"x"', "malformed"),
        ("json", JSON_BAR_TEMPLATE % ',"note":1,"note":2', None),
        ("json", '{"quote":[1],"symbol":"A","date":"2024-01-01"}', "no_close"),
        ("csv", 'A"x,y"B,2024-01-01,1,1,1,1,1', "malformed"),
        ("csv", '"A,""B""",2024-01-01,1,1,1,1,1', None),
        ("csv", 'A,2024-01-01,1,1,1,"1,000",1', "no_close"),
    ]
    table = warehouse.table("bars")
    ingest_feeds(feed_lines(spark, *((1, fmt, line) for fmt, line, _ in cases)), table)
    reasons = collect_sorted_rows(table.read(), "line_id", "reject_reason")
    assert [reason for _, reason in reasons] == [reason for *_, reason in cases]


def test_deliveries_accumulate_and_only_fill_gaps(spark, landing, warehouse):
    facts = MarketTables.within(warehouse).facts
    deliveries = warehouse.table("feed_bars")
    universe_df = make_df(
        spark, ASSET_UNIVERSE, [{"ticker": "A", "asset_class": "stock"}]
    )
    landing.write(
        make_raw_df(
            spark, [landed("A", january(2), 20.0), landed("A", january(3), None)]
        )
    )

    def land_lines(*lines):
        return land_feeds(
            feed_lines(spark, *lines), universe_df, landing, deliveries, facts
        )

    land_lines(
        (9, "csv", "a,2024-01-03,,,,30,"),
        (9, "csv", "a,2024-01-02,,,,99,"),
        (9, "csv", "cut"),
    )
    land_lines((8, "csv", "A,2024-01-04,,,,99,"), (8, "csv", "cut too"))
    unlisted_df = land_lines(
        (8, "csv", "A,2024-01-03,,,,99,"),
        (8, "csv", "A,2024-01-01,,,,99,"),
        (8, "json", JSON_BAR_TEMPLATE % "0"),
        (8, "csv", "B,2024-01-01,,,,1,"),
    )
    assert collect_sorted_rows(facts.read(), "date", "source", "close", "ma_7") == [
        (january(1), "json", 10, 10),
        (january(2), "main", 20, 15),
        (january(3), "csv", 30, 20),
    ]
    assert collect_sorted_rows(read_outcome(deliveries, QUARANTINED), "line") == [
        ("cut",)
    ]
    assert collect_sorted_rows(unlisted_df) == [(january(8), "csv", "B", 1)]


def test_later_rebuilds_and_merges_preserve_feed_bars(spark, landing, warehouse):
    universe_df = make_df(
        spark, ASSET_UNIVERSE, [{"ticker": "A", "asset_class": "stock"}]
    )
    landing.write(make_raw_df(spark, [landed("A", january(1), 10.0)]))
    lines_df = feed_lines(
        spark, (9, "csv", "A,2024-01-02,,,,20,"), (9, "csv", "A,2024-01-03,,,,30,")
    )
    land_feeds(
        lines_df,
        universe_df,
        landing,
        warehouse.table("bars"),
        MarketTables.within(warehouse)[0],
    )
    # Simulate a later job that only knows the fact table's name.
    facts = MarketTables.within(warehouse).facts
    merger = MergedFacts(landing, facts, fold_share=1)

    def collect_facts():
        return [
            row[1:]
            for row in collect_sorted_rows(
                facts.read(), "date", "source", "close", "ma_7"
            )
        ]

    expected = [("main", 10, 10), ("csv", 20, 15), ("csv", 30, 20)]
    rebuild_facts(landing, facts, as_of=january(8))
    assert collect_facts() == expected[:1]
    rebuild_facts(landing, facts)
    assert collect_facts() == expected
    merger.merge_new_loads()
    assert collect_facts() == expected

    # The main load takes precedence even though it predates the feed and has a lower close.
    landing.write(make_raw_df(spark, [landed("A", january(2), 2.0)]))
    merger.merge_new_loads()
    assert facts.changes().count() == 2
    assert collect_facts() == [("main", 10, 10), ("main", 2, 6), ("csv", 30, 14)]
    merger.withdraw(Batch(january(3), INCREMENTAL))
    assert collect_facts() == expected


def test_empty_delivery_preserves_main_facts(spark, landing, warehouse):
    facts = MarketTables.within(warehouse).facts
    universe_df = make_df(spark, ASSET_UNIVERSE, [])
    landing.write(make_raw_df(spark, [landed("A", january(1), 10.0)]))
    land_feeds(feed_lines(spark), universe_df, landing, warehouse.table("bars"), facts)
    assert collect_sorted_rows(facts.read(), "date", "source", "close") == [
        (january(1), "main", 10)
    ]


def test_rebuild_and_merge_read_mixed_parquet_date_encodings(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing with space"
    landing_dir.mkdir()
    timestamps = [datetime(2024, 1, 1, 23, 30), datetime(1969, 12, 31, 23, 30), None]
    encodings = {
        "days": (pa.date32(), {}),
        "int96": (pa.timestamp("ns"), {"use_deprecated_int96_timestamps": True}),
        "nanos": (pa.timestamp("ns"), {}),
        "micros": (pa.timestamp("us", "UTC"), {}),
    }
    for name, (arrow_type, options) in encodings.items():
        arrow_table = make_arrow_table(
            RAW_PRICES, [landed(name, None, 1.0, january(2))] * 3
        )
        arrow_table = arrow_table.set_column(
            0, "date", pa.array(timestamps).cast(arrow_type)
        )
        pq.write_table(arrow_table, landing_dir / f"{name}.parquet", **options)
    landing = Landing(spark, str(landing_dir))
    facts = MarketTables.within(warehouse).facts
    days = (None, date(1969, 12, 31), january(1))
    expected = [(name, day) for name in sorted(encodings) for day in days]

    assert rebuild_facts(landing, facts) == 12
    assert collect_sorted_rows(facts.read(), "ticker", "date") == expected
    MergedFacts(landing, facts).merge_new_loads()
    assert collect_sorted_rows(facts.read(), "ticker", "date") == expected


@pytest.mark.parametrize(
    "kind, options", [("csv", {"header": "true", "sep": ";"}), ("orc", {})]
)
def test_export_target_and_view_reflect_fact_updates(
    spark, landing, warehouse, tmp_path, kind, options
):
    facts, dimension, _ = MarketTables.within(warehouse)
    dimension.replace(
        make_df(spark, REF_ASSETS, [{"ticker": "A-USD", "sub_asset_class": "x;y"}])
    )
    target = Target(str(tmp_path / "published"), kind, options)
    for day in (1, 2, 3, 4):
        landing.write(
            make_raw_df(spark, [landed("A-USD", january(day), day + 0.00005)])
        )
        if day == 2:
            rebuild_facts(landing, facts)
        else:
            MergedFacts(landing, facts, fold_share=1).merge_new_loads()
        if day == 1:
            model = Model("every_day", ["crypto"], Materialization.VIEW)
            publish_model(facts, dimension, warehouse, model)
        view_rows = collect_sorted_rows(spark.table(f"{warehouse.database}.every_day"))
        mart_df = build_class_mart(facts.read(), dimension.read(), "crypto")
        assert view_rows == collect_sorted_rows(mart_df) and len(view_rows) == day
        publish_model(
            facts, dimension, warehouse, Model("t", ["crypto"], "table", target)
        )
    assert (
        collect_sorted_rows(
            spark.read.load(target.location, kind, mart_df.schema, **options)
        )
        == view_rows
    )
    with pytest.raises(ValueError, match="more than a published table"):
        Target(str(tmp_path)).write(mart_df)


def test_missed_loads_use_point_in_time_adjustment_factors(spark):
    """A 2-for-1 split takes effect on January 5; the provider has adjusted all earlier bars."""
    provider_df = make_df(
        spark,
        "ticker string, date timestamp_ntz, close double, `Adj Close` double",
        [
            {
                "ticker": "A",
                "date": datetime(2024, 1, day),
                "close": close,
                "Adj Close": adj_close,
            }
            for day, close, adj_close in [(2, 10.0, 5.0), (3, 0.0, 5.0), (5, 6.0, 6.0)]
        ],
    )
    assert normalize_column_names(provider_df).columns == [
        "ticker",
        "date",
        "close",
        "adj_close",
    ]
    run_dates = [january(2), january(4), january(5), january(6)]
    loads_df = make_raw_df(
        spark, [landed("A", january(1), 5.0, run_date) for run_date in run_dates]
    )
    point_in_time_df = undo_later_adjustments(loads_df, provider_df, run_dates)
    assert collect_sorted_rows(point_in_time_df, "ingestion_date", "close") == list(
        zip(run_dates, [5, 10, 10, 5])
    )
