"""Queries that replay the log table through the streaming jobs and return their stored output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from swapbars.operators import bars, trades
from swapbars.plans.stores import BarSpec
from swapbars.queries.common import create_temp_stores
from swapbars.schemas import LOG_KEY
from swapbars.sources.warehouse import Warehouse
from swapbars.streaming import aggregates, block_times
from swapbars.streaming import stores as store_streams
from swapbars.streaming.board import PriceBoard
from swapbars.streaming.feeds import Replay, run_replays
from swapbars.streaming.sinks import Schedule

# Number of replay chunks. A replay can be stopped between chunks, and a large chunk may span several micro-batches.
NUM_MICRO_BATCHES = 3


def stream_swaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream logs into the swap store, stopping before the last batch and resuming from the checkpoint."""
    warehouse = Warehouse(spark, sf_dir)
    stores = create_temp_stores(spark)
    logs = _create_log_replay(warehouse)
    schedule = Schedule(f"{stores.folder}/checkpoint")
    for remaining_chunks in (1, 0):
        run_replays(
            store_streams.stream_swaps(logs.stream(), warehouse, stores, schedule),
            [logs],
            leave=remaining_chunks,
        )
    swaps = trades.with_net_amounts(warehouse.with_pools(stores.swaps.read()))
    return swaps.select(
        *LOG_KEY,
        "block_number",
        "block_ts",
        "dex",
        "pool_address",
        "net0",
        "net1",
        "trader",
    )


def stream_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream logs into 5-minute bars with digests, correcting bars when logs arrive late."""
    warehouse = Warehouse(spark, sf_dir)
    stores = create_temp_stores(spark)
    logs = _create_log_replay(warehouse)
    schedule = Schedule(f"{stores.folder}/checkpoint")
    spec = BarSpec(
        "5min", (*bars.VOLUME_MEASURES, "mean_price", "digest"), fill_gaps=False
    )
    run_replays(
        store_streams.stream_bars(logs.stream(), warehouse, stores, spec, schedule),
        [logs],
    )
    return stores.bars(spec).read().drop("symbol0", "symbol1")


def stream_candles_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream hourly candles per pair, stopping before the last batch and resuming from the checkpoint."""
    return _run_streaming_aggregate(
        spark, sf_dir, aggregates.candles("1H"), stops=(1, 0)
    ).drop("end_ts")


def stream_sliding_volumes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each pair's volume and VWAP over a 1-hour window that slides every 15 minutes."""
    return _run_streaming_aggregate(
        spark, sf_dir, aggregates.sliding_volumes("1H", "15min")
    )


def stream_price_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit one alert per pool and 5-minute window in which the price swings by more than 5%."""
    return _run_streaming_aggregate(
        spark, sf_dir, aggregates.price_alerts("5min")
    ).drop("end_ts")


def stream_latest_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track each pool's latest price. Late or redelivered logs never overwrite a newer price."""
    warehouse = Warehouse(spark, sf_dir)
    stores = create_temp_stores(spark)
    logs = _create_log_replay(warehouse)
    price_board = PriceBoard(spark, f"{stores.folder}/board")
    run_replays(
        price_board.follow(
            logs.stream(), warehouse, stores, Schedule(f"{stores.folder}/checkpoint")
        ),
        [logs],
    )
    return price_board.read()


def stream_block_time_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Timestamp swaps by joining the log stream with the block header stream."""
    warehouse = Warehouse(spark, sf_dir)
    stores = create_temp_stores(spark)
    logs = _create_log_replay(warehouse)
    schedule = Schedule(f"{stores.folder}/checkpoint")
    blocks = Replay.in_order_of(
        warehouse.table("chain_blocks"), "block_ts", NUM_MICRO_BATCHES
    )
    run_replays(
        block_times.match_block_times(
            logs.stream(), blocks.stream(), warehouse, stores, schedule
        ),
        [logs, blocks],
    )
    return block_times.matched_swaps(stores).read()


def _create_log_replay(warehouse: Warehouse) -> Replay:
    return Replay.in_order_of(
        warehouse.table("chain_logs"), "seen_at", NUM_MICRO_BATCHES
    )


def _run_streaming_aggregate(
    spark: SparkSession,
    sf_dir: str,
    aggregate: aggregates.LiveAggregate,
    stops: Sequence[int] = (0,),
) -> DataFrame:
    """Replay the logs through ``aggregate`` and read its table. ``stops`` lists how many chunks remain at each stop."""
    warehouse = Warehouse(spark, sf_dir)
    stores = create_temp_stores(spark)
    logs = _create_log_replay(warehouse)
    schedule = Schedule(f"{stores.folder}/checkpoint")
    for remaining_chunks in stops:
        run_replays(
            aggregate.follow(logs.stream(), warehouse, stores, schedule),
            [logs],
            leave=remaining_chunks,
        )
    return aggregate.table(stores).read()
