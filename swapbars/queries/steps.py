"""Queries that expose the intermediate output of individual pipeline steps for debugging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swapbars.functions import aliased_exprs
from swapbars.operators import bars, decoding, pools, trades
from swapbars.operators.blocks import block_range
from swapbars.operators.rejects import accepted
from swapbars.plans import from_files, pool_index
from swapbars.queries.common import REPORTING_PERIOD, create_temp_stores
from swapbars.scale.scratch import stage
from swapbars.schemas import LOG_KEY, PAIR_KEY, SERIES_KEY
from swapbars.sources import bar_files, csv_files
from swapbars.sources.warehouse import Warehouse


def pool_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the factory lookups for pool discovery: every combination of valid pair and valid catalog row."""
    catalog, pairs = map(
        accepted, pool_index.validate_inputs(Warehouse(spark, sf_dir)).values()
    )
    return pools.build_lookups(catalog, pairs).select(
        "dex", "factory_address", "method", "fee", *PAIR_KEY
    )


def filter_valid_pools(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the factory lookup results that resolve to an existing pool."""
    return pools.filter_existing_pools(Warehouse(spark, sf_dir).table("pool_registry"))


def scan_pool_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pool index in the CSV format that existing consumers expect, then read it back."""
    path = f"{create_temp_stores(spark).folder}/pool_index.csv"
    csv_files.write_pool_index(pool_index.find_pools(Warehouse(spark, sf_dir)), path)
    return csv_files.read_pool_index(spark, path)


def attach_swap_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each pool with its swap event layout and topic, or null if its DEX is unsupported."""
    warehouse = Warehouse(spark, sf_dir)
    enriched_pools = pools.with_protocol(
        warehouse.table("pool_contracts"), warehouse.table("protocols")
    )
    return enriched_pools.select("pool_address", "dex", "layout", "swap_topic")


def attach_token_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each pool with its token symbols and decimals, or null where they are unknown."""
    warehouse = Warehouse(spark, sf_dir)
    tokens = warehouse.table("tokens")
    enriched_pools = pools.with_token_fields(
        warehouse.table("pool_contracts"), tokens, "symbol", "decimals"
    )
    return enriched_pools.select(
        "pool_address", *SERIES_KEY, "symbol0", "decimals0", "symbol1", "decimals1"
    )


def filter_swap_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct raw swap events from known pools in the reporting period, before decoding."""
    warehouse = Warehouse(spark, sf_dir)
    logs_in_range = block_range(
        warehouse.table("chain_blocks"), *REPORTING_PERIOD
    ).select(warehouse.table("chain_logs"))
    events = decoding.filter_pool_logs(logs_in_range, warehouse.known_pools())
    return events.select(
        *LOG_KEY, "block_number", "pool_address", "dex", "data"
    ).distinct()


def coerce_amounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each stored swap's amounts with non-integer values set to null, plus a count of those values."""
    warehouse = Warehouse(spark, sf_dir)
    swaps = warehouse.stored_swaps(warehouse.known_pools()).select(
        "*", *aliased_exprs(n_bad=trades.count_invalid_amounts_sql())
    )
    return trades.coerce_amounts(swaps, fallback="NULL").select(
        "row_id", *trades.ALL_AMOUNT_COLUMNS, "n_bad"
    )


def scan_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write daily bars as per-pair files in both layouts, then read them back into one DataFrame."""
    warehouse = Warehouse(spark, sf_dir)
    folder = f"{create_temp_stores(spark).folder}/pair_files"
    measures = ("volume0", "volume1", "mean_price", "digest")
    daily_bars = stage(
        warehouse.with_symbols(
            bars.make_bars(warehouse.stored_trades(), "1D", measures)
        )
    )
    for layout in bar_files.PAIR_FILE_HEADERS:
        bar_files.write_pair_files(
            daily_bars, f"{folder}/{layout}", layout, folder_per_pair=False
        )
    return bar_files.read_pair_files(spark, f"{folder}/*")


def bars_from_swap_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build 5-minute priced bars per legacy swap file; ``status`` shows whether its labels allow computing volumes."""
    warehouse = Warehouse(spark, sf_dir)
    measures = (*bars.VOLUME_MEASURES, "mean_price", "digest")
    return from_files.make_bars_by_label(
        warehouse,
        create_temp_stores(spark),
        pool_index.find_pools(warehouse),
        "5min",
        measures,
    )
