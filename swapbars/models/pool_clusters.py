"""Cluster pools by trading behaviour."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapbars.functions import aliased_exprs, times
from swapbars.models.features import to_feature_vector
from swapbars.operators import bars
from swapbars.scale.scratch import cached, stage, stage_and_measure
from swapbars.schemas import POOL_KEY
from swapbars.session import run_concurrently

_FEATURE_COLUMNS = ("n_trades", "active_hours", "buy_share", "peak_share")
_FEATURE_EXPRS = ("ln(n_trades)", "ln(active_hours)", "buy_share", "peak_share")
_ZERO_VARIANCE_TOLERANCE = 1e-12


def pool_traits(trades: DataFrame) -> DataFrame:
    """Compute per-pool features: trade count, active hours, share of buys, and share of trades in the peak hour."""
    hourly_bars = bars.make_bars(
        trades, times.HOUR, ("n_trades", "n_buys"), by=POOL_KEY
    )
    return hourly_bars.groupBy(*POOL_KEY).agg(
        *aliased_exprs(
            n_trades="sum(n_trades)",
            active_hours="count(*)",
            buy_share="sum(n_buys) / sum(n_trades)",
            peak_share="max(n_trades) / sum(n_trades)",
        )
    )


def cluster_pools(trades: DataFrame, n_clusters: int = 5, n_init: int = 5) -> DataFrame:
    """Return ``pool_traits`` with a ``cluster`` ID from k-means on the standardised features.

    Most pools are nearly idle and have identical features, so the model is fitted on distinct points weighted by
    count. K-means can converge to a poor local optimum, so it is run with ``n_init`` seeds and the lowest-cost
    fit is kept, preferring fits with no empty cluster.
    """
    stats_sql = ", ".join(
        f"array(avg({expr}), stddev_pop({expr}))" for expr in _FEATURE_EXPRS
    )
    pools, feature_stats = stage_and_measure(pool_traits(trades), f"array({stats_sql})")
    scaled_features = [
        (
            f"({expr} - {mean!r}D) / {stddev!r}D"
            if (stddev or 0) > _ZERO_VARIANCE_TOLERANCE
            else "0"
        )
        for expr, (mean, stddev) in zip(_FEATURE_EXPRS, feature_stats)
    ]
    points = stage(
        pools.groupBy(*_FEATURE_COLUMNS)
        .count()
        .select(to_feature_vector(scaled_features).alias("features"), "count")
    )
    distances = [
        _squared_distance_sql(scaled_features, centroid)
        for centroid in _fit_centroids(points, n_clusters, n_init)
    ]
    candidates = ", ".join(
        f"struct({sql} AS distance, {cluster_id} AS number)"
        for cluster_id, sql in enumerate(distances or ["0"])
    )
    nearest_cluster = f"array_min(array({candidates})).number"
    return pools.withColumn("cluster", F.expr(nearest_cluster))


def _fit_centroids(
    points: DataFrame, n_clusters: int, n_init: int
) -> list[Sequence[float]]:
    first_points = points.take(n_clusters + 1)
    if len(first_points) <= n_clusters:
        return [point.features for point in first_points]

    def fit(seed: int) -> tuple:
        model = KMeans(
            k=n_clusters, weightCol="count", seed=seed, maxIter=100, tol=2e-3
        ).fit(points)
        has_empty_cluster = min(model.summary.clusterSizes) == 0
        return (
            has_empty_cluster,
            model.summary.trainingCost,
            seed,
            model.clusterCenters(),
        )

    with cached(points):
        return min(
            run_concurrently(
                points.sparkSession, *(partial(fit, seed) for seed in range(n_init))
            )
        )[-1]


def _squared_distance_sql(features: Sequence[str], centroid: Sequence[float]) -> str:
    return " + ".join(
        f"pow({expr} - ({float(value)!r}D), 2)"
        for expr, value in zip(features, centroid)
    )
