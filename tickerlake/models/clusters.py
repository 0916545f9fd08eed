"""K-means clustering of symbols by volatility and liquidity."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    log1p,
    median,
    stddev_pop,
    when,
)

from tickerlake.functions.numbers import finite_or_null
from tickerlake.operators.history import with_returns
from tickerlake.operators.market import MIN_RETURNS
from tickerlake.sources.scratch import materialize

log = logging.getLogger(__name__)

FEATURES = ("typical_move", "log_volume")
_SYMBOLS_PER_TASK = 200_000
_MIN_TASKS = 8
_MAX_STARTS = 5
# On unstructured 2D data, a good fit leaves an unexplained variance ratio of about this value divided by k.
_EXPECTED_RESIDUAL = 1.7


def symbol_features(bars: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Compute each symbol's median absolute return and mean log volume."""
    volume = finite_or_null(col("volume"))
    return (
        with_returns(bars)
        .groupBy("symbol")
        .agg(
            count("daily_return").alias("returns"),
            median(F.abs("daily_return")).alias("typical_move"),
            coalesce(avg(when(volume >= 0, log1p(volume))), lit(0.0)).alias(
                "log_volume"
            ),
        )
        .filter(col("returns") >= min_returns)
        .drop("returns")
    )


def cluster_symbols(
    features: DataFrame, clusters: int = 5, seed: int = 7, max_residual: float = 0.4
) -> DataFrame:
    """Add a k-means ``cluster`` column using features scaled to unit variance. Constant features are ignored.

    Logs the ratio of within-cluster to total variance, as a warning if it exceeds ``max_residual``.
    """
    features = materialize(features, "features")
    summary = features.agg(
        count("*").alias("symbols"),
        *[
            when(F.min(name) < F.max(name), stddev_pop(name)).alias(name)
            for name in FEATURES
        ],
    ).first()
    # Round for determinism: the last digits of a distributed floating-point sum depend on summation order.
    scaled = [
        col(name) / float(f"{summary[name]:.9g}") for name in FEATURES if summary[name]
    ]
    if not scaled:
        return features.withColumn("cluster", lit(0))
    points = features.withColumn("point", array_to_vector(array(*scaled)))
    # Initial centroids are sampled by row position, so partitioning and row order must be deterministic.
    num_partitions = max(_MIN_TASKS, summary.symbols // _SYMBOLS_PER_TASK)
    partitioned = points.repartition(num_partitions, "symbol").sortWithinPartitions(
        "symbol"
    )
    total_variation = summary.symbols * len(scaled)
    model = _fit(partitioned, clusters, seed, total_variation)
    residual = model.summary.trainingCost / total_variation
    level = logging.WARNING if residual > max_residual else logging.INFO
    log.log(
        level,
        "The clusters leave %.3f of the variation; %.3f at most is wanted",
        residual,
        max_residual,
    )
    return model.transform(points).drop("point")


def _fit(
    points: DataFrame, clusters: int, seed: int, total_variation: float
) -> KMeansModel:
    """Return the best k-means fit, restarting with a new seed when a high cost suggests a poor local optimum."""
    k_means = KMeans(
        k=clusters, maxIter=100, tol=1e-3, featuresCol="point", predictionCol="cluster"
    )
    models = []
    for attempt in range(_MAX_STARTS):
        models.append(k_means.setSeed(seed + attempt).fit(points))
        if (
            models[-1].summary.trainingCost
            <= _EXPECTED_RESIDUAL / clusters * total_variation
        ):
            break
    return min(
        models, key=lambda model: round(model.summary.trainingCost / total_variation, 9)
    )
