"""Queries that analyse trader behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swapbars.analytics import estimates, routes, traders
from swapbars.sources.warehouse import Warehouse


def swap_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the route of every transaction with multiple swaps."""
    return routes.swap_routes(Warehouse(spark, sf_dir).log_swaps())


def cyclic_arbitrage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect cyclic arbitrage across pools and report the trader's profit or loss."""
    return routes.cyclic_arbitrage(Warehouse(spark, sf_dir).log_swaps())


def sandwich_attacks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect traders who front-run and back-run other traders' swaps in the same pool and block."""
    return routes.detect_sandwich_attacks(Warehouse(spark, sf_dir).log_swaps())


def wash_trading(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect traders who inflate a pool's daily volume by buying and selling nearly equal amounts."""
    return traders.wash_trading(Warehouse(spark, sf_dir).log_trades())


def trader_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each trader's swaps, starting a new session after more than 30 minutes of inactivity."""
    return traders.sessionize_swaps(Warehouse(spark, sf_dir).timed_log_swaps())


def trader_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute trader retention by DEX and daily cohort."""
    return traders.retention(Warehouse(spark, sf_dir).timed_log_swaps())


def trader_fifo_profit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each trader's realised cost and proceeds per pair using FIFO matching."""
    return traders.compute_fifo_profit(Warehouse(spark, sf_dir).log_trades())


def approx_distinct_traders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct traders in each series, per day and overall."""
    return estimates.distinct_traders(Warehouse(spark, sf_dir).timed_log_swaps())


def approx_heavy_traders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters, such as routers and bots, that receive at least 0.5% of a DEX's swaps."""
    return estimates.find_heavy_hitters(Warehouse(spark, sf_dir).log_swaps())
