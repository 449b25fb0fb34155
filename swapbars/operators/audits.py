"""Data quality reports on the inputs, to review before relying on the bars built from them."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapbars.functions import aliased_exprs, columns, times, wide_ints
from swapbars.layouts import BUILT_IN_LAYOUTS, dispatch_by_layout
from swapbars.operators.bars import with_bucket_start
from swapbars.operators.decoding import filter_logs_by_topic
from swapbars.operators.trades import AMOUNT_COLUMNS_BY_LAYOUT
from swapbars.scale.ordered import (
    WindowFrame,
    Last,
    Min,
    OrderedGroups,
    Sum,
    with_order_statistics,
)
from swapbars.scale.scratch import stage
from swapbars.schemas import LOG_KEY

LATE_AFTER_SECONDS = 600
_BLOCKS_PER_SLICE = 16_384


def count_invalid_amounts(stored_swaps: DataFrame) -> DataFrame:
    """Count missing, non-integer and over-38-digit values for each pool and amount column that has any."""
    amounts_map = dispatch_by_layout(
        BUILT_IN_LAYOUTS,
        lambda layout: f"""map({", ".join(f"'{name}', {name}" for name in AMOUNT_COLUMNS_BY_LAYOUT[layout.name])})""",
    )
    error_type = f"""CASE WHEN cell IS NULL OR cell = '' THEN 'missing'
                     WHEN NOT {wide_ints.is_integer("cell")} THEN 'bad'
                     WHEN {wide_ints.is_wide("cell")} THEN 'wide'
                END"""
    counts = aliased_exprs(
        n_cells="count(*)",
        n_missing="count_if(fault = 'missing')",
        n_bad="count_if(fault = 'bad')",
        n_wide="count_if(fault = 'wide')",
        first_row_id="min(if(fault IS NULL, NULL, row_id))",
    )
    return (
        stored_swaps.selectExpr(
            "pool_address", "row_id", f"explode({amounts_map}) AS (column_name, cell)"
        )
        .withColumn("fault", F.expr(error_type))
        .groupBy("pool_address", "column_name")
        .agg(*counts)
        .filter("first_row_id IS NOT NULL")
    )


def find_block_gaps(blocks: DataFrame, logs: DataFrame) -> DataFrame:
    """Find ranges of block numbers missing from the timeline, and count the logs left without a timestamp in each."""
    orphan_counts = stage(
        logs.filter("block_number IS NOT NULL")
        .join(blocks, "block_number", "left_anti")
        .groupBy("block_number", F.lower("address").alias("address"))
        .agg(F.count_distinct(*LOG_KEY).alias("n_logs"))
    )
    # Union the blocks with the orphaned logs' block numbers; the last known block before a row identifies its gap.
    timeline = OrderedGroups.sliced_by(
        blocks.unionByName(
            orphan_counts.select("block_number").distinct(), allowMissingColumns=True
        ),
        keys=[],
        order=["block_number"],
        slices=f"floor(block_number / {_BLOCKS_PER_SLICE})",
    ).fold(
        before=Last(
            "if(block_ts IS NULL, NULL, struct(block_number, block_ts))",
            WindowFrame.BEFORE,
        )
    )
    in_or_after_gap = stage(
        timeline.rows.withColumn(
            "from_block", F.expr("before.block_number + 1")
        ).filter("block_ts IS NULL OR block_number > from_block")
    )
    orphans_per_gap = (
        orphan_counts.join(in_or_after_gap, "block_number")
        .groupBy("from_block")
        .agg(
            *aliased_exprs(n_logs="sum(n_logs)", n_addresses="count(DISTINCT address)")
        )
    )
    gaps = in_or_after_gap.filter("block_ts IS NOT NULL").select(
        "from_block",
        *aliased_exprs(
            to_block="block_number - 1",
            n_blocks="block_number - from_block",
            before_ts="before.block_ts",
            after_ts="block_ts",
        ),
    )
    return gaps.join(orphans_per_gap, "from_block", "left").fillna(
        0, ["n_logs", "n_addresses"]
    )


def find_symbol_collisions(tokens: DataFrame, pools: DataFrame) -> DataFrame:
    """Find tokens that share a symbol, ignoring padding and ASCII case. ``is_main`` flags the one in the most pools."""
    normalized_symbol = f"translate(trim(symbol), '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
    pool_tokens = pools.selectExpr("explode(array(token0, token1)) AS address")
    normalized_tokens = (
        tokens.selectExpr("address", "symbol", f"{normalized_symbol} AS symbol_key")
        .filter("symbol_key != ''")
        .join(
            pool_tokens.groupBy("address").agg(F.count("*").alias("n_pools")),
            "address",
            "left",
        )
        .fillna(0, ["n_pools"])
    )
    symbol_groups = OrderedGroups.of(
        normalized_tokens, ["symbol_key"], ["address"]
    ).fold(
        n_tokens=Sum("1", WindowFrame.WHOLE),
        main=Min("struct(-n_pools AS fewer_pools, address)", WindowFrame.WHOLE),
    )
    collisions = symbol_groups.rows.filter("n_tokens > 1").withColumn(
        "is_main", F.expr("address = main.address")
    )
    return collisions.select(
        "address", "symbol", "symbol_key", "n_tokens", "n_pools", "is_main"
    )


def untracked_pools(
    logs: DataFrame, protocols: DataFrame, pool_index: DataFrame, pools: DataFrame
) -> DataFrame:
    """Find addresses that emit swap events but are not in the pool index, enriched with any metadata in ``pools``."""
    events = filter_logs_by_topic(logs, protocols).select(
        *LOG_KEY, "block_number", F.lower("address").alias("pool_address")
    )
    activity = (
        events.join(pool_index.select("pool_address"), "pool_address", "left_anti")
        .groupBy("pool_address")
        .agg(
            *aliased_exprs(
                n_logs="count(DISTINCT tx_hash, log_index)",
                n_transactions="count(DISTINCT tx_hash)",
                first_block="min(block_number)",
                last_block="max(block_number)",
            )
        )
    )
    return pools.join(activity, "pool_address", "right").withColumnRenamed(
        "pool_address", "address"
    )


def compute_log_delivery_stats(
    logs: DataFrame, blocks: DataFrame, late_after: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Compute redelivered and late log counts and the exact p99 delay for each hour of block time."""
    distinct_logs = logs.groupBy(*LOG_KEY, "block_number", "seen_at").agg(
        F.count("*").alias("copies")
    )
    histogram = (
        with_bucket_start(distinct_logs.join(blocks, "block_number"), times.HOUR)
        .withColumns(columns(delay=times.seconds_between("block_ts", "seen_at")))
        .groupBy("start_ts", "delay")
        .agg(*aliased_exprs(logs="count(*)", copies="sum(copies)"))
    )
    hourly_groups = OrderedGroups.of(histogram, ["start_ts"], ["delay"])
    ranked = with_order_statistics(
        hourly_groups, "delay", weight="logs", p99="(99 * n + 99) DIV 100"
    )
    return ranked.groupBy("start_ts").agg(
        *aliased_exprs(
            n_logs="sum(logs)",
            n_redelivered="sum(copies - logs)",
            n_late=f"sum(if(delay > {late_after}, logs, 0))",
            p99_delay="max(p99)",
            max_delay="max(delay)",
        )
    )
