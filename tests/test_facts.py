"""Example-based and property-based tests for price cleaning, indicators and the mart."""

import statistics
from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.operators.indicators import build_facts
from quotemill.operators.marts import build_class_mart
from quotemill.plans.daily import MarketTables
from quotemill.plans.facts import rebuild_facts, refresh_facts
from quotemill.plans.marts import publish_class_models, publish_mart
from quotemill.plans.upkeep import compact_landing, drop_superseded_rows
from quotemill.schemas import INDICATOR_COLUMNS, REF_ASSETS
from quotemill.sources.landing import Landing
from tests.builders import (
    NAN,
    make_df,
    january,
    landed,
    make_raw_df,
    collect_sorted_rows,
)
from tests.probes import list_parquet_files, get_final_plan, unreadable

WORKED_EXAMPLE = [
    landed("AAA-USD", january(1), 100, volume=10.9),
    landed("AAA-USD", january(2), 115, volume=22),
    landed("AAA-USD", january(2), 110, january(4), volume=21),
    landed("AAA-USD", january(3), 99, volume=30),
    landed("AAA-USD", january(3), None, january(5)),
    landed("AAA-USD", january(13), 0),
    landed("AAA-USD", january(14), 5, volume=50),
    landed("BBB-USD", january(1), 0.123456, volume=7),
    landed("CCC-B", january(5), 50, volume=1000, asset_class="stock"),
    landed("CCC-B", january(6), NAN, asset_class="stock"),
]
DIMENSION = [
    {"ticker": "AAA-USD", "sub_asset_class": "altcoin", "asset_class": "stock"}
]


def test_facts_match_worked_example(spark):
    facts_df = build_facts(make_raw_df(spark, WORKED_EXAMPLE))
    assert collect_sorted_rows(
        facts_df, "ticker", "date", "close", "volume", *INDICATOR_COLUMNS
    ) == [
        ("AAA-USD", january(1), 100, 10, None, 100, 100, None),
        ("AAA-USD", january(2), 110, 21, 0.1, 105, 105, None),
        ("AAA-USD", january(3), 99, 30, -0.1, 103, 103, 0.141421),
        ("AAA-USD", january(13), 0, None, -1, 77.25, 77.25, 0.585947),
        ("AAA-USD", january(14), 5, 50, None, 62.8, 62.8, 0.585947),
        ("BBB-USD", january(1), 0.123456, 7, None, 0.123456, 0.123456, None),
        ("CCC-B", january(5), 50, 1000, None, 50, 50, None),
    ]


def test_mart_matches_worked_example(spark):
    facts_df = build_facts(make_raw_df(spark, WORKED_EXAMPLE))
    assert collect_sorted_rows(
        build_class_mart(facts_df, make_df(spark, REF_ASSETS, DIMENSION), "crypto")
    ) == [
        (january(1), 0.1235, 7, 0.123456, 0.123456, "BBB", None, "Monday"),
        (january(1), 100, 10, 100, 100, "AAA", "altcoin", "Monday"),
        (january(2), 110, 21, 105, 105, "AAA", "altcoin", "Tuesday"),
        (january(3), 99, 30, 103, 103, "AAA", "altcoin", "Wednesday"),
        (january(13), 0, None, 77.25, 77.25, "AAA", "altcoin", "Saturday"),
        (january(14), 5, 50, 62.8, 62.8, "AAA", "altcoin", "Sunday"),
    ]


def test_window_frames_count_rows_not_calendar_days(spark):
    records = [
        landed("A", january(1) + timedelta(2 * bar), bar) for bar in range(1, 33)
    ]
    fact_rows = collect_sorted_rows(
        build_facts(make_raw_df(spark, records)), "close", *INDICATOR_COLUMNS
    )
    assert [fact_rows[bar - 1] for bar in (2, 7, 8, 30, 31, 32)] == [
        (2, 1, 1.5, 1.5, None),
        (7, 0.166667, 4, 4, 0.31336),
        (8, 0.142857, 5, 4.5, 0.303145),
        (30, 0.034483, 27, 15.5, 0.19547),
        (31, 0.033333, 28, 16.5, 0.192994),
        (32, 0.032258, 29, 17.5, 0.103009),
    ]


def _reference_facts(records):
    closes = {}
    for row in sorted(
        records, key=lambda row: (row["ingestion_date"], row["close"] or 0)
    ):
        if row["close"] is not None:
            closes[row["ticker"], row["date"]] = row["close"]
    for ticker in sorted({ticker for ticker, _ in closes}):
        series = [closes[key] for key in sorted(closes) if key[0] == ticker]
        returns = [
            (curr - prev) / prev if prev else None
            for prev, curr in zip([0, *series], series)
        ]
        for end in range(1, len(series) + 1):
            non_null_returns = [
                value for value in returns[:end][-30:] if value is not None
            ]
            yield (
                series[end - 1],
                returns[end - 1],
                statistics.mean(series[:end][-7:]),
                statistics.mean(series[:end][-30:]),
                (
                    statistics.stdev(non_null_returns)
                    if len(non_null_returns) > 1
                    else None
                ),
            )


landed_rows = st.builds(
    landed,
    st.sampled_from(["A", "a"]),
    st.dates(january(1), january(12)),
    st.sampled_from([None, 0.0, -2.0, 1.0, 4.0, 8.0]),
    st.dates(january(20), january(22)),
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(records=st.lists(landed_rows, min_size=15, max_size=60), dice=st.randoms())
def test_facts_are_unaffected_by_row_order_and_duplicates(spark, records, dice):
    replayed_records = dice.sample(records * 2, 2 * len(records))
    facts_df = build_facts(make_raw_df(spark, replayed_records).repartition(3))
    expected = [
        tuple(value if value is None else round(value, 6) for value in row)
        for row in _reference_facts(records)
    ]
    actual = collect_sorted_rows(
        facts_df, "ticker", "date", "close", *INDICATOR_COLUMNS
    )
    assert [row[2:] for row in actual] == expected


def test_late_arriving_bar_affects_exactly_the_next_thirty_bars(
    spark, landing, warehouse
):
    days = [january(1) + timedelta(offset) for offset in range(40)]
    landing.write(
        make_raw_df(
            spark, [landed("A", day, 1, days[-1]) for day in days[:2] + days[3:]]
        )
    )
    fact_table = warehouse.table("facts")
    assert rebuild_facts(landing, fact_table) == 39

    late_date = days[-1] + timedelta(1)
    landing.write(
        make_raw_df(
            spark,
            [landed("A", days[2], 2, late_date), landed("A", days[39], 3, late_date)],
        )
    )
    assert collect_sorted_rows(
        refresh_facts(landing, fact_table), "date", "change_type", "old_close"
    ) == [
        (days[2], "added", None),
        *((day, "affected", 1) for day in days[3:33]),
        (days[39], "revised", 1),
    ]


def test_class_models_are_materialized_as_table_view_or_not_at_all(spark, warehouse):
    fact_table = warehouse.table("facts")
    dimension_table = warehouse.table("dimension")
    dimension_table.replace(make_df(spark, REF_ASSETS, DIMENSION))
    for records in (WORKED_EXAMPLE[:1], WORKED_EXAMPLE):
        fact_table.replace(build_facts(make_raw_df(spark, records)))
        publish_class_models(fact_table, dimension_table, warehouse)
    assert spark.table(f"{warehouse.database}.crypto_model").count() == 6
    assert spark.table(f"{warehouse.database}.stock_model").count() == 1
    assert not warehouse.table("etf_model").exists()


def test_compaction_is_idempotent_and_preserves_facts(spark, odd_dir, tmp_path):
    original = Landing(spark, f"{odd_dir}/raw_prices.parquet")
    compacted = Landing.scratch(spark, archive=compact_landing(original, str(tmp_path)))
    # Rerunning compaction before switching to the new archive must not corrupt the source archive.
    for _ in range(2):
        recompacted = Landing.scratch(
            spark, archive=compact_landing(compacted, str(tmp_path))
        )
    assert compacted.read().count() < original.read().count()
    assert collect_sorted_rows(recompacted.read()) == collect_sorted_rows(
        compacted.read()
    )
    assert collect_sorted_rows(build_facts(compacted.read())) == collect_sorted_rows(
        build_facts(original.read())
    )


def test_skew_handling_does_not_change_compaction_result(spark, odd_dir):
    raw_df = Landing(spark, f"{odd_dir}/raw_prices.parquet").read()
    assert collect_sorted_rows(
        drop_superseded_rows(raw_df, crowded_rows=2)
    ) == collect_sorted_rows(drop_superseded_rows(raw_df))


def test_crypto_mart_prunes_other_asset_class_partitions(spark, landing, warehouse):
    tables = MarketTables.within(warehouse)
    tables.dimension.replace(make_df(spark, REF_ASSETS, DIMENSION))
    landing.write(make_raw_df(spark, WORKED_EXAMPLE))
    rebuild_facts(landing, tables.facts)
    with unreadable(
        list_parquet_files(f"{tables.facts.stored.current_folder()}/asset_class=stock")
    ):
        publish_mart(*tables)
    assert tables.mart.read().count() == 6


def test_rebuild_counts_raw_rows_without_a_count_action(
    spark, landing, warehouse, monkeypatch
):
    landing.write(make_raw_df(spark, [landed("A", january(20), None)] * 2))
    assert rebuild_facts(landing, MarketTables.within(warehouse).facts) == 2
    assert MarketTables.within(warehouse).facts.read().isEmpty()
    landing.write(make_raw_df(spark, WORKED_EXAMPLE))
    monkeypatch.setattr(type(landing.read()), "count", None)
    assert rebuild_facts(landing, MarketTables.within(warehouse).facts) == 12


def test_rebuild_shuffles_only_skewed_tickers_twice(
    spark, landing, warehouse, monkeypatch
):
    monkeypatch.setattr("quotemill.operators.bars.CROWDED_TICKER_ROWS", 5)
    null_ticker_records = [landed(None, january(1), close) for close in (1, 2)]
    landing.write(make_raw_df(spark, WORKED_EXAMPLE + null_ticker_records))
    fact_table = warehouse.table("facts")
    written_dfs = []
    monkeypatch.setattr(fact_table, "replace", lambda df, _: written_dfs.append(df))
    assert rebuild_facts(landing, fact_table) == 12
    plan = get_final_plan(*written_dfs)
    assert "REPARTITION_BY_COL" in plan and "= AAA-USD" in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert collect_sorted_rows(*written_dfs) == collect_sorted_rows(
        build_facts(landing.read())
    )
