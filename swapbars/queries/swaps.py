"""Queries that decode logs and return individual swaps."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from swapbars.functions import aliased_exprs, wide_ints
from swapbars.layouts import (
    BUILT_IN_LAYOUTS,
    V2,
    V3,
    TokenFlow,
    SwapLayout,
    PayloadWord,
)
from swapbars.operators import bars, blocks, decoding, pools, trades
from swapbars.operators.rejects import filter_rejected
from swapbars.queries.common import create_temp_stores
from swapbars.scale.scratch import stage
from swapbars.schemas import LOG_KEY, SERIES_KEY
from swapbars.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# A custom layout whose event identifies the sold and bought tokens by index.
INDEXED_LAYOUT = SwapLayout(
    name="indexed",
    words=(
        PayloadWord("sold_index", bits=1),
        PayloadWord("sold_amount"),
        PayloadWord("bought_index", bits=1),
        PayloadWord("bought_amount"),
    ),
    flows=(
        TokenFlow(
            "if(sold_index = 0, sold_amount, '0')",
            "if(bought_index = 0, bought_amount, '0')",
        ),
        TokenFlow(
            "if(sold_index = 1, sold_amount, '0')",
            "if(bought_index = 1, bought_amount, '0')",
        ),
    ),
    valid_if="{sold_index} != {bought_index}",
)


def decode_v2_swaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode all v2 swap events from known and unknown pools, with exact amounts."""
    return _decode_all_swaps(Warehouse(spark, sf_dir), V2)


def decode_v3_swaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode all v3 swap events from known and unknown pools, with exact amounts and pool state."""
    return _decode_all_swaps(Warehouse(spark, sf_dir), V3)


def _decode_all_swaps(warehouse: Warehouse, layout: SwapLayout) -> DataFrame:
    events = decoding.filter_logs_by_layout(
        warehouse.table("chain_logs"), warehouse.table("protocols"), layout
    )
    is_wide = " OR ".join(
        wide_ints.is_wide(word.name)
        for word in layout.words
        if word.sql_type == "STRING"
    )
    return decoding.decode_swaps(events, [layout]).select(
        *LOG_KEY,
        "block_number",
        *aliased_exprs(address="pool_address"),
        *(word.name for word in layout.words),
        *(("sender", "recipient") if layout.has_parties else ()),
        *aliased_exprs(is_wide=is_wide),
    )


def quarantine_bad_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine the full records of pool logs that fail swap validation and return each log's reject reason."""
    warehouse = Warehouse(spark, sf_dir)
    output_columns = [*LOG_KEY, "block_number", "pool_address", "dex", "reject_reason"]
    # Deduplicate after filtering so that the valid logs, which are the vast majority, are not shuffled.
    validated_logs = warehouse.decoded_logs(
        warehouse.all_pools(), keep_redelivered=True
    )
    rejected_logs = stage(
        filter_rejected(validated_logs).select(*output_columns, "record").distinct()
    )
    create_temp_stores(spark).set_aside({"logs": rejected_logs})
    return rejected_logs.select(*output_columns)


def time_to_block(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each log's ``seen_at`` timestamp to the next block using an as-of join."""
    warehouse = Warehouse(spark, sf_dir)
    targets = warehouse.table("chain_logs").selectExpr("seen_at AS target_ts")
    return blocks.asof_join_next_block(targets, warehouse.table("chain_blocks"))


def scale_swap_volumes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every stored swap with its symbols, decimal-adjusted volumes, price and side."""
    warehouse = Warehouse(spark, sf_dir)
    swaps = trades.coerce_amounts(
        warehouse.stored_swaps(warehouse.known_pools(with_tokens=True))
    )
    enriched_trades = warehouse.with_symbols(
        trades.with_volumes(trades.with_flows(swaps))
    )
    return enriched_trades.select(
        "row_id",
        *SERIES_KEY,
        "symbol0",
        "symbol1",
        "block_ts",
        "volume0",
        "volume1",
        "price",
        "side",
    )


def custom_protocol_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build hourly bars for DEXes that use a built-in layout or ``INDEXED_LAYOUT``."""
    warehouse = Warehouse(spark, sf_dir, layouts=(*BUILT_IN_LAYOUTS, INDEXED_LAYOUT))
    for dex, n_pools in pools.find_unsupported_dexes(
        warehouse.all_pools()
    ).toLocalIterator():
        log.warning("dex %s has no layout, so its %d pools get no bars", dex, n_pools)
    group_keys = (*SERIES_KEY, "layout")
    # Bars with digests scan the trades twice, so stage them to avoid decoding twice.
    decoded_trades = stage(
        warehouse.log_trades().select(
            *group_keys, "block_ts", "position", "tx_hash", "volume0", "volume1"
        )
    )
    return bars.make_bars(decoded_trades, "1H", by=group_keys).drop("end_ts")
