"""Streaming queries that write to the same swap and bar stores as the batch jobs.

Logs are deduplicated against the swap store, so they can arrive late or be redelivered after any delay, and batch and
streaming runs can alternate on one output directory. Pools, tokens and block times are refreshed for each micro-batch,
and records that were waiting on them are backfilled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swapbars.functions import times
from swapbars.plans.extraction import ExtractionResult, extraction
from swapbars.plans.stores import BarSpec, Stores
from swapbars.scale.scratch import scratch_scope, stage_and_measure
from swapbars.schemas import CHAIN_LOGS_SCHEMA
from swapbars.sources.warehouse import Warehouse
from swapbars.streaming.open_buckets import LiveBarUpdater
from swapbars.streaming.recording import BatchRecorder
from swapbars.streaming.sinks import Schedule
from swapbars.streaming.watching import ChangeDetector

# Callback that syncs a table with the swap store, given the current input tables and the latest extraction result.
Update = Callable[[Warehouse, ExtractionResult], object]


class BatchSaver:
    """Writes the new swaps from each micro-batch of a single query run, then runs the update callbacks.

    A stream reads each log only once, so swap events from addresses that match no known pool are held and replayed in
    the micro-batch in which the pool becomes known.
    """

    def __init__(self, stores: Stores, *updates: Update) -> None:
        self._stores = stores
        self._updates = updates
        self._watcher = ChangeDetector()

    def save(self, logs_df: DataFrame, warehouse: Warehouse) -> None:
        """Process a micro-batch. After a failure, use a new saver, as a restarted query does."""
        changes = self._watcher.look(warehouse)
        held_logs = self._stores.held_logs
        n_ready = 0
        with scratch_scope():
            if buckets := held_logs.buckets(changes.pool_buckets):
                ready_df, n_ready = stage_and_measure(
                    held_logs.ready(warehouse.known_pools(), buckets), "count(*)"
                )
            batch_warehouse = warehouse.with_tables(
                chain_logs=_union_held_logs(logs_df, ready_df) if n_ready else logs_df
            )
            with extraction(
                batch_warehouse, self._stores, held_topics=self._watcher.swap_topics
            ) as result:
                for update in self._updates:
                    update(batch_warehouse, replace(result, news=changes))
            if n_ready:
                held_logs.release(ready_df)


def stream_swaps(
    logs_df: DataFrame,
    warehouse: Warehouse,
    stores: Stores,
    schedule: Schedule,
    *updates: Update,
    recorder: BatchRecorder | None = None,
) -> StreamingQuery:
    """Append each incoming swap to the swap store exactly once, quarantine undecodable logs, and run the updates.

    Counts are recorded for each micro-batch. Pass your own ``recorder`` to wait for the final counts to be saved.
    """
    saver = BatchSaver(stores, *updates)
    return schedule.for_each_batch(
        logs_df,
        lambda batch_df: saver.save(batch_df, warehouse),
        recorder or BatchRecorder(stores),
    )


def stream_bars(
    logs_df: DataFrame,
    warehouse: Warehouse,
    stores: Stores,
    spec: BarSpec,
    schedule: Schedule,
    lateness: times.Interval = "10min",
    recorder: BatchRecorder | None = None,
) -> StreamingQuery:
    """Run ``stream_swaps`` and upsert the changed bars after each micro-batch.

    Trades arriving within ``lateness`` are added to their bucket's streaming state. Later trades are never dropped:
    their bars are recomputed from the swap store.
    """
    bar_updater = LiveBarUpdater(stores, spec, lateness)
    recorder = recorder or BatchRecorder(stores)
    recorder.at_end(bar_updater.close)
    return stream_swaps(
        logs_df, warehouse, stores, schedule, bar_updater.update, recorder=recorder
    )


def _union_held_logs(logs_df: DataFrame, held_df: DataFrame) -> DataFrame:
    parsed_df = held_df.select(
        F.inline(
            F.array(
                F.from_json("record", CHAIN_LOGS_SCHEMA).withField(
                    "seen_at", F.col("seen_at")
                )
            )
        )
    )
    return logs_df.select(*parsed_df.columns).union(parsed_df)
