"""Asset segmentation: k-means clustering by behaviour and risk level classification."""

import logging

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    get,
    greatest,
    lit,
    lower,
    median,
    stddev_pop,
    stddev_samp,
    when,
)

from quotemill.functions.days import is_weekend
from quotemill.functions.series import varies
from quotemill.functions.values import clip_symmetric
from quotemill.models.evaluation import Evaluation, evaluate
from quotemill.models.features import MIN_VOLATILITY, robust_volatility, sqrt_abs_return
from quotemill.operators.bars import compute_log_returns, turnover, with_log_returns
from quotemill.operators.ranking import with_position
from quotemill.session import checkpoint

log = logging.getLogger(__name__)

RISK_LEVELS = ("low", "medium", "high")
HOLD_OUT_EVERY = 5
MIN_RETURNS = 30

# Tickers are binned by their standardised features into a grid of at most 301 by 301 cells.
_CELL_WIDTH = 0.04
_GRID_EXTENT = 6.0

_RESTARTS = 40
_MAX_ITERATIONS = 100


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def _k_means(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means once with k-means++ seeding and return the inertia and centroids."""
    centroids, sampling_weights = points[:0], weights
    for _ in range(k):
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(points, centroids).min(axis=1)
    for _ in range(_MAX_ITERATIONS):
        membership = weights * (
            _squared_distances(points, centroids).argmin(axis=1) == np.c_[:k]
        )
        sizes = membership.sum(axis=1, keepdims=True)
        new_centroids = np.where(
            sizes > 0, membership @ points / np.maximum(sizes, 1), centroids
        )
        if np.allclose(new_centroids, centroids):
            break
        centroids = new_centroids
    return weights @ _squared_distances(points, centroids).min(axis=1), centroids


def _fit_best_centroids(df: DataFrame, features: list[Column], k: int) -> np.ndarray:
    """Return the centroids of the best k-means run, sorted by the first feature.

    A single run often converges to a poor local optimum. Dozens of restarts on the binned data
    cost less than one extra pass over the DataFrame.
    """
    cell_index = array(
        *(
            floor(clip_symmetric(value, _GRID_EXTENT) / _CELL_WIDTH)
            for value in features
        )
    )
    cell_mean = array(*(avg(value) for value in features))
    cells = sorted(df.groupBy(cell_index).agg(cell_mean, count("*")).collect())
    points = np.array([point for _, point, _ in cells])
    weights = np.array([size for _, _, size in cells], dtype=float)
    rng = np.random.default_rng(0)
    runs = (
        _k_means(points, weights, min(k, len(cells)), rng) for _ in range(_RESTARTS)
    )
    centroids = min(runs, key=lambda run: run[0])[1]
    return centroids[np.argsort(centroids[:, 0])]


def cluster_by_behaviour(bars: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster tickers by volatility and turnover. Cluster 0 has the lowest volatility."""
    feature_cols = ("log_volatility", "log_turnover")
    assets = checkpoint(
        with_log_returns(bars)
        .groupBy("ticker")
        .agg(
            F.log(stddev_samp("log_return")).alias("log_volatility"),
            F.log(avg(turnover())).alias("log_turnover"),
            ((count("log_return") >= MIN_RETURNS) & varies("log_return")).alias(
                "measurable"
            ),
        )
        .filter("measurable")
        .drop("measurable")
        .dropna()
    )
    stats = assets.agg(
        *(array(avg(name), stddev_pop(name)) for name in feature_cols)
    ).first()
    if stats[0][0] is None:
        return assets.withColumn("cluster_id", lit(0))
    features = [
        (col(name) - mean) / (stddev or 1)
        for name, (mean, stddev) in zip(feature_cols, stats)
    ]
    distances = array(
        *(
            sum((feature - value) ** 2 for feature, value in zip(features, centroid))
            for centroid in _fit_best_centroids(assets, features, num_clusters).tolist()
        )
    )
    nearest_cluster = array_position(distances, array_min(distances)) - 1
    return assets.withColumn("cluster_id", nearest_cluster.cast("int"))


def _get_risk_labels(dimension: DataFrame) -> DataFrame:
    """Return each ticker's valid risk level (case-insensitive), or null if its rows conflict."""
    level = lower("risk_level")
    return (
        dimension.filter(level.isin(*RISK_LEVELS))
        .groupBy("ticker")
        .agg(when(~varies(level), F.min(level)).alias("known_level"))
    )


def _with_predicted_level(assets: DataFrame, feature_cols: list[str]) -> DataFrame:
    levels = lit(list(RISK_LEVELS))
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(assets)
    train_df = assembled_df.filter(col("subset") == "train").withColumn(
        "label", array_position(levels, col("known_level")) - 1
    )
    if train_df.isEmpty():
        return assets.withColumn("predicted_level", lit("medium"))
    model = LogisticRegression(family="multinomial", regParam=0.003, maxIter=20).fit(
        train_df
    )
    predicted_level = get(levels, col("prediction").cast("int"))
    return model.transform(assembled_df).withColumn("predicted_level", predicted_level)


def predict_risk_level(bars: DataFrame, dimension: DataFrame) -> Evaluation:
    """Train a classifier on price behaviour and predict a risk level for each ticker.

    Every fifth labelled ticker is held out for testing. The reported errors are the
    misclassification rates of the model and of a baseline that always predicts ``medium``.
    """
    features = {
        "calm_volatility": F.log(
            greatest(median(F.abs("log_return")), lit(MIN_VOLATILITY))
        ),
        "volatility": F.log(robust_volatility(avg(sqrt_abs_return("log_return")))),
        "weekend_share": avg(is_weekend("date").cast("double")),
    }
    features_df = checkpoint(
        compute_log_returns(bars)
        .groupBy("ticker")
        .agg(
            count("*").alias("returns"),
            *(features[name].alias(name) for name in features)
        )
        .filter(col("returns") >= MIN_RETURNS)
        .join(_get_risk_labels(dimension), "ticker", "left")
        .withColumn("is_known", col("known_level").isNotNull())
    )
    subset = (
        when(~col("is_known"), "new")
        .when((col("position") + 1) % HOLD_OUT_EVERY == 0, "test")
        .otherwise("train")
    )
    indexed_df = with_position(features_df, ["is_known"], ["ticker"])
    assets = checkpoint(indexed_df.withColumn("subset", subset))
    predictions = _with_predicted_level(assets, list(features)).select(
        "ticker", "known_level", "subset", "predicted_level"
    )
    label = col("known_level")
    result = evaluate(
        "Risk levels, share predicted wrong",
        predictions,
        is_tested=col("subset") == "test",
        model_error=avg((label != col("predicted_level")).cast("double")),
        naive_error=avg((label != "medium").cast("double")),
    )
    if result.tested:
        log.info("Risk levels: accuracy %.3f on the test rows", 1 - result.model_error)
    return result
