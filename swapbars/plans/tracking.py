"""Incrementally update tables derived from the swap store, regardless of which job wrote the swaps.

Every append to the swap store has a batch number, and each derived table checkpoints the last batch it processed. An
update processes all later batches. A swap with no block timestamp or token decimals is deferred to the table's wait
lists and processed once the missing data arrives.

The checkpoint advances and wait list entries are released only after the rows are written. If a job fails before then,
the same swaps are delivered again (at-least-once), so updates to derived tables must be idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapbars.operators.blocks import BLOCK_BAND, BlockSpans
from swapbars.plans.extraction import DISTINCT_HOURS_AGG, ExtractionResult
from swapbars.plans.stores import Stores
from swapbars.scale.joins import prepare_lookup_table
from swapbars.scale.scratch import scratch_scope, stage_and_measure
from swapbars.session import run_concurrently
from swapbars.sources.tables import Table
from swapbars.sources.wait_lists import POOL_BUCKET, ChangeScope, WaitList
from swapbars.sources.warehouse import Warehouse

SWAP_BATCH_CHECKPOINT_KEY = "swap_batch"

# Takes swaps and the hours they cover (None for the entire store), and returns the number of rows written.
SwapConsumer = Callable[[DataFrame, Collection[int] | None], int]


@dataclass(frozen=True)
class UpdateReport:
    """Counts of the rows an update wrote and the new swaps it deferred."""

    rows_written: int = 0
    swaps_without_time: int = 0
    swaps_without_decimals: int = 0


def get_wait_lists(table: Table) -> dict[str, WaitList]:
    """Return the table's wait lists by key column. Each tracks the block bands that contain deferred swaps."""
    key_specs = {
        "block_number": ("BIGINT", BLOCK_BAND),
        "pool_address": ("STRING", POOL_BUCKET),
    }
    return {
        name: WaitList(
            table.spark,
            f"{table.path}/_waiting/{name}",
            f"{name} {sql_type}, block_band BIGINT",
            name,
            bucket,
        )
        for name, (sql_type, bucket) in key_specs.items()
    }


def process_pending_swaps(
    warehouse: Warehouse,
    stores: Stores,
    table: Table,
    pools: DataFrame,
    consumer: SwapConsumer,
    extraction: ExtractionResult | None = None,
    from_scratch: bool = False,
) -> UpdateReport:
    """Call ``consumer`` with the swaps that are new to the table or were deferred and are now ready, if there are any.

    Args:
        pools: Pools whose swaps can be processed once they have a timestamp.
        extraction: The latest extraction result. If it covers all new batches, its swaps are reused to avoid a store read.
        from_scratch: Ignore the checkpoint and reprocess the entire store.
    """
    checkpoint = 0 if from_scratch else table.noted(SWAP_BATCH_CHECKPOINT_KEY)
    latest_batch = stores.swaps.last_batch().number
    if checkpoint > latest_batch:
        raise ValueError(f"{table.path} was made from another swap store")
    wait_lists = get_wait_lists(table)
    with scratch_scope():
        ready_entries = _find_ready_entries(
            wait_lists,
            warehouse,
            pools,
            extraction.news if extraction else ChangeScope(),
        )
        if checkpoint == latest_batch and not ready_entries:
            return UpdateReport()
        can_reuse_extraction = extraction is not None and extraction.batches == (
            checkpoint,
            latest_batch,
        )
        if can_reuse_extraction and not ready_entries:
            swaps, hours = extraction.swaps, extraction.hours if checkpoint else None
        elif not checkpoint:
            swaps, hours = stores.dated_swaps(warehouse), None
        else:
            pending = (
                extraction.swaps
                if can_reuse_extraction
                else stores.swaps_since(checkpoint, warehouse)
            )
            for name, (entries, bands) in ready_entries.items():
                pending = _union_deferred_swaps(
                    pending,
                    stores.dated_swaps(warehouse, block_band=bands),
                    entries,
                    name,
                    bands,
                )
            swaps, hours = stage_and_measure(pending, DISTINCT_HOURS_AGG)
        rows_written, deferred_counts = run_concurrently(
            stores.spark,
            lambda: consumer(swaps, hours),
            lambda: _defer_swaps(wait_lists, swaps, pools),
        )
        for name, (entries, _) in ready_entries.items():
            wait_lists[name].release(entries)
    table.log.note(**{SWAP_BATCH_CHECKPOINT_KEY: latest_batch})
    return UpdateReport(rows_written, *deferred_counts)


def _find_ready_entries(
    wait_lists: dict[str, WaitList],
    warehouse: Warehouse,
    pools: DataFrame,
    news: ChangeScope,
) -> dict[str, tuple[DataFrame, list[int]]]:
    """Return each wait list's ready entries and their block bands, omitting lists that have none."""
    ready_entries = {}
    for name, changed_buckets in (
        ("block_number", news.block_bands),
        ("pool_address", news.pool_buckets),
    ):
        if buckets := wait_lists[name].buckets(changed_buckets):
            lookup_df = (
                warehouse.blocks_in(BlockSpans.of_bands(buckets))
                if name == "block_number"
                else pools
            )
            ready_entries[name] = stage_and_measure(
                wait_lists[name].ready(lookup_df, buckets), "collect_set(block_band)"
            )
    return {
        name: (entries, bands)
        for name, (entries, bands) in ready_entries.items()
        if bands
    }


def _union_deferred_swaps(
    pending: DataFrame,
    stored: DataFrame,
    entries: DataFrame,
    name: str,
    bands: list[int],
) -> DataFrame:
    """Union ``pending`` with the stored swaps matching ``entries``. Deduplicating by entry key avoids shuffling swaps."""
    ready_keys = prepare_lookup_table(
        entries.selectExpr(f"{name} AS _awaited").distinct()
    )
    is_deferred = F.expr(f"{name} = _awaited") & F.expr(BLOCK_BAND).isin(bands)
    return pending.join(ready_keys, is_deferred, "left_anti").unionByName(
        stored.join(ready_keys, is_deferred, "left_semi")
    )


def _defer_swaps(
    wait_lists: dict[str, WaitList], swaps: DataFrame, pools: DataFrame
) -> list[int]:
    """Add wait list entries for swaps with no timestamp or no match in ``pools``, and return the swap count for each case."""
    flagged_swaps = swaps.join(
        pools.selectExpr("pool_address", "true AS is_usable"), "pool_address", "left"
    )
    deferred = flagged_swaps.filter("block_ts IS NULL OR is_usable IS NULL").selectExpr(
        f"{BLOCK_BAND} AS block_band",
        "if(block_ts IS NULL, block_number, NULL) AS block_number",
        "if(block_ts IS NULL, NULL, pool_address) AS pool_address",
    )
    count_exprs = ", ".join(
        f"coalesce(sum(nvl2({name}, count, 0)), 0)" for name in wait_lists
    )
    entries, counts = stage_and_measure(
        deferred.groupBy(*deferred.columns).count(), f"array({count_exprs})"
    )
    for (name, wait_list), count in zip(wait_lists.items(), counts):
        if count:
            wait_list.add(entries.filter(f"{name} IS NOT NULL"), is_placed=True)
    return counts
