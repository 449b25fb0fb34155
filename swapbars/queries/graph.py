"""Queries over the token graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swapbars.analytics import token_graph
from swapbars.sources.warehouse import Warehouse


def token_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the token graph's connected components, within which any token can be swapped for any other."""
    warehouse = Warehouse(spark, sf_dir)
    return token_graph.find_token_components(
        warehouse.table("pool_contracts"), warehouse.table("tokens")
    )


def propagate_dollar_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive a USD price for every token connected to a stablecoin through traded pairs."""
    warehouse = Warehouse(spark, sf_dir)
    return token_graph.derive_usd_prices(
        warehouse.stored_trades(), warehouse.table("tokens")
    )


def token_flow_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank tokens by PageRank over the trade flow graph."""
    return token_graph.compute_token_pagerank(Warehouse(spark, sf_dir).log_swaps())


def best_conversion_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each token's best conversion rate to a stablecoin in at most four hops."""
    return token_graph.best_conversion_rates(Warehouse(spark, sf_dir).stored_trades())
