"""Sector-level time series analytics, built on returns aggregated to one row per sector and day."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_samp,
    exp,
    greatest,
    least,
    when,
)

from quotemill.analytics.vectors import Period
from quotemill.functions.series import correlation, expanding_window
from quotemill.operators.bars import filter_period_with_prior_close, compute_log_returns
from quotemill.operators.dimension import with_sector
from quotemill.session import checkpoint, create_local_df

_MAX_NEWTON_STEPS = 200


def sector_returns(bars: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute the count (``members``) and unweighted mean of log returns per sector and day."""
    return (
        with_sector(compute_log_returns(bars), dimension)
        .groupBy("sector", "date")
        .agg(count("*").alias("members"), avg("log_return").alias("mean_log_return"))
    )


def sector_index(returns: DataFrame) -> DataFrame:
    """Chain-link mean returns into a base-100 index, so constituent changes cause no jumps."""
    index_level = 100 * exp(F.sum("mean_log_return").over(expanding_window("sector")))
    return returns.withColumn("index_level", index_level)


def sector_correlations(returns: DataFrame, min_days: int = 30) -> DataFrame:
    """Compute the covariance and correlation of each sector pair over their overlapping dates."""

    def select_join_side(suffix: str) -> DataFrame:
        return returns.select(
            "date",
            col("sector").alias(f"sector_{suffix}"),
            col("mean_log_return").alias(suffix),
        )

    return (
        select_join_side("a")
        .join(select_join_side("b"), "date")
        .filter(col("sector_a") < col("sector_b"))
        .groupBy("sector_a", "sector_b")
        .agg(
            count("*").cast("int").alias("shared_days"),
            covar_samp("a", "b").alias("covariance"),
            correlation("a", "b").alias("correlation"),
        )
        .filter(col("shared_days") >= min_days)
    )


def equal_risk_weights(covariance: np.ndarray) -> np.ndarray:
    """Solve for positive weights that sum to 1 and equalise contributions to portfolio variance.

    The weights minimise ``w'Cw / 2 - sum(ln w)`` up to scale. Damped Newton steps keep them
    positive and converge from any starting point (Spinu, "An Algorithm for Computing Risk Parity
    Weights", 2013).
    """
    stddevs = np.sqrt(np.diag(covariance))
    correlations = covariance / np.outer(stddevs, stddevs)
    weights = np.ones(len(stddevs))
    for _ in range(_MAX_NEWTON_STEPS):
        gradient = correlations @ weights - 1 / weights
        step = np.linalg.lstsq(correlations + np.diag(weights**-2), gradient)[0]
        decrement = np.sqrt(max(gradient @ step, 0))
        weights -= step / (1 + decrement)
        if decrement < 1e-12:
            break
    return weights / stddevs / (weights / stddevs).sum()


def risk_parity(bars: DataFrame, dimension: DataFrame, period: Period) -> DataFrame:
    """Compute risk parity weights per sector, treating missing daily returns as 0.

    Spark sums the products of returns for each sector pair. Only aggregates are collected to the
    driver for the solver, and their size is independent of the number of tickers and days.
    """
    returns = checkpoint(
        sector_returns(
            filter_period_with_prior_close(bars, period.start, period.end), dimension
        )
    )
    n_days = returns.select("date").distinct().count()
    sector_return = col("mean_log_return")
    fill_value = when(count("*") < n_days, 0.0)
    is_non_constant = least(F.min(sector_return), fill_value) < greatest(
        F.max(sector_return), fill_value
    )
    totals = (
        returns.groupBy("sector")
        .agg(F.sum(sector_return), is_non_constant.alias("varies"))
        .filter("varies")
    )
    sums_by_sector = {sector: total for sector, total, _ in sorted(totals.collect())}
    schema = "sector string, volatility double, weight double"
    if not sums_by_sector:
        return create_local_df(returns.sparkSession, [], schema)
    series = returns.filter(col("sector").isin(list(sums_by_sector))).select(
        "date", "sector", sector_return
    )
    cross_products = (
        series.toDF("date", "first", "a")
        .join(series.toDF("date", "second", "b"), "date")
        .groupBy("first", "second")
        .agg(F.sum(col("a") * col("b")).alias("product"))
        .toArrow()
    )
    return_sums = np.array(list(sums_by_sector.values()))
    covariance = -np.outer(return_sums, return_sums) / n_days
    cell_indices = (
        np.searchsorted(list(sums_by_sector), cross_products[axis].to_pylist())
        for axis in (0, 1)
    )
    covariance[tuple(cell_indices)] += cross_products["product"].to_numpy()
    covariance /= n_days - 1
    rows = zip(
        sums_by_sector, np.sqrt(np.diag(covariance)), equal_risk_weights(covariance)
    )
    return create_local_df(returns.sparkSession, rows, schema)
