"""Named queries for the machine learning models. Holdout errors are logged."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.models import (
    anomalies,
    direction,
    forecasts,
    garch,
    imputation,
    regimes,
    segments,
)
from quotemill.sources.datasets import (
    DataSource,
    read_daily_bars,
    read_priced_bars,
    read_table,
)


def _read_raw_prices(spark: SparkSession, data: DataSource) -> DataFrame:
    return read_table(spark, data, "raw_prices")


def asset_behaviour_clusters(spark: SparkSession, data: DataSource) -> DataFrame:
    """Group assets into five clusters by volatility and turnover."""
    return segments.cluster_by_behaviour(read_priced_bars(spark, data, "volume"))


def predict_risk_level(spark: SparkSession, data: DataSource) -> DataFrame:
    """Predict each asset's risk level from its price behaviour, training on labelled assets."""
    dimension = read_table(spark, data, "ref_assets")
    return segments.predict_risk_level(read_priced_bars(spark, data), dimension).rows


def volatility_forecast(
    spark: SparkSession, data: DataSource, start: date = date(2026, 1, 1)
) -> DataFrame:
    """Forecast each asset's volatility over the next 30 bars at every month end."""
    return forecasts.forecast_volatility(read_priced_bars(spark, data), start).rows


def volume_forecast(
    spark: SparkSession, data: DataSource, start: date = date(2026, 5, 1)
) -> DataFrame:
    """Forecast each bar's volume one day ahead, as a baseline for detecting unusual trading."""
    return forecasts.forecast_volume(read_daily_bars(spark, data, "volume"), start).rows


def impute_missing_closes(spark: SparkSession, data: DataSource) -> DataFrame:
    """Impute closes for missing days in crypto series and for bars held out for evaluation."""
    crypto_bars = imputation.filter_single_class_bars(
        _read_raw_prices(spark, data), "crypto"
    )
    return imputation.impute_closes(crypto_bars).rows


def garch_volatility(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate each asset's GARCH(1,1) parameters and daily conditional volatility."""
    return garch.fit_garch_volatility(read_priced_bars(spark, data))


def market_regimes(spark: SparkSession, data: DataSource) -> DataFrame:
    """Label each day as calm or turbulent for each asset class."""
    return regimes.detect_market_regimes(read_priced_bars(spark, data, "asset_class"))


def bar_anomaly_scores(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute an anomaly score for each bar to prioritise it for review."""
    bars = read_daily_bars(spark, data, "high", "low", "volume", "asset_class")
    return anomalies.score_anomalies(bars, read_table(spark, data, "ref_assets"))


def next_bar_direction(spark: SparkSession, data: DataSource) -> DataFrame:
    """Predict the probability that each bar's next close is higher, training on prior months."""
    return direction.predict_next_bar_direction(read_priced_bars(spark, data))


def next_bar_direction_scorecard(spark: SparkSession, data: DataSource) -> DataFrame:
    """Evaluate the direction predictions by month against the base rate of price increases."""
    return direction.build_monthly_scorecard(next_bar_direction(spark, data))
