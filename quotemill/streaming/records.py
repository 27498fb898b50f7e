"""Intraday ingestion and price alert streams, which write each bar version at most once."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, ifnull, lit, when

from quotemill.functions.series import lead_value, relative_change
from quotemill.operators.bars import (
    filter_period_with_prior_close,
    get_positive_daily_bars,
)
from quotemill.operators.intraday import (
    DATED_FEED_SCHEMA,
    LATENESS_THRESHOLD,
    normalize_feed,
)
from quotemill.plans.quarantine import outcome
from quotemill.sources import files
from quotemill.sources.landing import Landing
from quotemill.sources.tables import Table
from quotemill.streaming.sinks import (
    DatedFolder,
    StreamRun,
    collect_distinct_dates,
    date_filter,
)

ALERT_MOVE_THRESHOLD = 0.05

_ALERT_BAR_COLUMNS = ("bar_id", "ticker", "bar_time", "close")
ALERT_COLUMNS = (*_ALERT_BAR_COLUMNS, "reference_date", "reference_close", "move")
_ALERT_SCHEMA = (
    "bar_id bigint, ticker string, bar_time timestamp_ntz, close double, reference_date date, "
    "reference_close double, move double, date date"
)


def intraday_folder(spark: SparkSession, path: str) -> DatedFolder:
    """Landed short bars, under ``outcome=accepted`` or ``outcome=quarantined`` and then by date."""
    schema = f"{DATED_FEED_SCHEMA}, status string, outcome string"
    return DatedFolder(spark, path, schema, ("outcome", "date"))


def land_intraday(feed: DataFrame, sink: DatedFolder, run: StreamRun) -> None:
    """Write each bar version once, marked ``on_time``, ``late`` or, if invalid, ``rejected``."""
    is_invalid = col("bar_time").isNull() | col("close").isNull()
    status = (
        when(is_invalid, "rejected")
        .when(col("received_at") - col("bar_time") > lit(LATENESS_THRESHOLD), "late")
        .otherwise("on_time")
    )
    labeled_df = normalize_feed(feed).withColumns(
        {"status": status, "outcome": outcome(is_invalid)}
    )
    run.process(labeled_df, sink.add_unseen)


def alert_folder(spark: SparkSession, path: str) -> DatedFolder:
    """Return the price alert sink, partitioned by bar date."""
    return DatedFolder(spark, path, _ALERT_SCHEMA)


def get_previous_closes(bars_df: DataFrame, days: Collection[date]) -> DataFrame:
    """Return each ticker's last daily close before each of ``days``, with that day as ``date``."""
    valid_through = ifnull("next_date", lit(date.max))
    covered_days = F.filter(
        lit(sorted(days)), lambda day: (day > col("date")) & (day <= valid_through)
    )
    return (
        filter_period_with_prior_close(bars_df, min(days), max(days))
        .withColumn("next_date", lead_value("date"))
        .select(
            "ticker",
            col("date").alias("reference_date"),
            col("close").alias("reference_close"),
            explode(covered_days).alias("day"),
        )
        .withColumnRenamed("day", "date")
    )


def raise_price_alerts(
    feed: DataFrame,
    landing: Landing,
    baselines: Table,
    alert_sink: DatedFolder,
    run: StreamRun,
) -> None:
    """Write an alert for each live bar version that is 5% or more from the previous daily close.

    Each day's reference closes are cached in ``baselines`` and recomputed when the landing folder
    changes. Each micro-batch records the baseline version it uses, so replays are deterministic.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = collect_distinct_dates(batch_df)
        if not days:
            return
        marker_prefix = f"{alert_sink.path}/_baselines/{batch_id}-"
        markers = files.matching(alert_sink.spark, f"{marker_prefix}*")
        baseline_version = (
            markers[0].rpartition("-")[2] if markers else f"as{landing.fingerprint()}"
        )
        baseline_filter = date_filter(days) & (col("loads") == baseline_version)
        if not markers:
            cached_days = (
                collect_distinct_dates(baselines.read().filter(baseline_filter))
                if baselines.exists()
                else set()
            )
            if days - cached_days:
                closes_df = get_previous_closes(
                    get_positive_daily_bars(landing.read()), days - cached_days
                )
                versioned_df = closes_df.withColumn("loads", lit(baseline_version))
                baselines.replace_partitions(versioned_df, ["date", "loads"])
            files.touch(alert_sink.spark, marker_prefix + baseline_version)
        alerts_df = (
            batch_df.join(baselines.read().filter(baseline_filter), ["ticker", "date"])
            .withColumn("move", relative_change("close", "reference_close"))
            .filter(F.abs("move") >= ALERT_MOVE_THRESHOLD)
        )
        alert_sink.add_unseen(alerts_df.select(*ALERT_COLUMNS, "date"), batch_id)

    valid_df = normalize_feed(feed).filter(
        col("bar_time").isNotNull() & (col("close") > 0)
    )
    run.process(valid_df.select(*_ALERT_BAR_COLUMNS, "date"), process_batch)
