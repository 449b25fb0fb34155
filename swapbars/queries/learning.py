"""Machine learning queries over bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swapbars.models import activity, anomalies, direction, pool_clusters
from swapbars.queries.common import create_temp_stores
from swapbars.sources.warehouse import Warehouse

# Holdout period excluded from training, in UTC.
TEST_PERIOD = ("2026-03-01 00:00", "2026-03-01 23:00")


def forecast_hourly_trades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each series' forecast and actual trade counts for every hour of the holdout day."""
    model_path = f"{create_temp_stores(spark).folder}/activity_model"
    return activity.backtest(
        Warehouse(spark, sf_dir).stored_trades(), *TEST_PERIOD, model_path
    )


def predict_bar_direction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the predicted probability of a higher close and the actual outcome for each 5-minute bar of the holdout day."""
    return direction.backtest(
        Warehouse(spark, sf_dir).stored_trades(), "5min", TEST_PERIOD[0]
    )


def cluster_pools(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group pools into five clusters by trading behavior."""
    return pool_clusters.cluster_pools(Warehouse(spark, sf_dir).stored_trades())


def score_unusual_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each 5-minute bar for volume and price anomalies, such as pumps and drains."""
    return anomalies.score_bars(Warehouse(spark, sf_dir).stored_trades(), "5min")
