"""Data quality queries that audit the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swapbars.operators import audits
from swapbars.plans.pool_index import find_pools
from swapbars.plans.verification import verify_bars
from swapbars.scale.scratch import stage
from swapbars.sources.warehouse import Warehouse


def audit_stored_amounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing, non-numeric and oversized amounts in the swap store by pool and column."""
    warehouse = Warehouse(spark, sf_dir)
    return audits.count_invalid_amounts(warehouse.stored_swaps(warehouse.known_pools()))


def audit_block_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps in the block sequence and count the logs that each gap leaves without a timestamp."""
    warehouse = Warehouse(spark, sf_dir)
    return audits.find_block_gaps(
        warehouse.table("chain_blocks"), warehouse.table("chain_logs")
    )


def audit_symbol_clashes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find distinct tokens that share a symbol, whose bars would collide in outputs named by symbol."""
    warehouse = Warehouse(spark, sf_dir)
    return audits.find_symbol_collisions(
        warehouse.table("tokens"), warehouse.table("pool_contracts")
    )


def audit_log_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute hourly latency and redelivery statistics for logs."""
    warehouse = Warehouse(spark, sf_dir)
    return audits.compute_log_delivery_stats(
        warehouse.table("chain_logs"), warehouse.table("chain_blocks")
    )


def find_untracked_pools(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find addresses that emit swap events but are not discovered from the catalog and requested pairs."""
    warehouse = Warehouse(spark, sf_dir)
    indexed_pools = stage(find_pools(warehouse).select("pool_address"))
    logs, protocols, pools = map(
        warehouse.table, ("chain_logs", "protocols", "pool_contracts")
    )
    return audits.untracked_pools(logs, protocols, indexed_pools, pools)


def verify_bar_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return archived bars whose digest or volumes don't match the archived swaps, with the expected values."""
    warehouse = Warehouse(spark, sf_dir)
    mismatched_bars, _ = verify_bars(
        warehouse, warehouse.table("archive_bars"), warehouse.table("archive_swaps")
    )
    return mismatched_bars
