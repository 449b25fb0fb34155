"""Stage two: decode raw logs and append the new swaps to the swap store."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from swapbars.functions import aliased_exprs, times
from swapbars.layouts import get_word_column_types
from swapbars.operators import decoding
from swapbars.operators.blocks import (
    CO_PARTITION_CONF,
    BlockJoin,
    BlockSpans,
    PoolJoin,
    block_range,
)
from swapbars.plans.stores import Stores
from swapbars.scale.scratch import cached, scratch_scope, stage
from swapbars.schemas import LOG_KEY
from swapbars.session import run_concurrently
from swapbars.sources.wait_lists import ChangeScope
from swapbars.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DISTINCT_HOURS_AGG = f"collect_set(floor(unix_seconds(block_ts) / {times.HOUR}))"
LOG_COUNT_AGGS = {
    "logs_fetched": "count_if(reject_reason IS DISTINCT FROM 'unknown_dex')",
    "logs_decoded": "count_if(reject_reason IS NULL)",
    "logs_failed": "count_if(reject_reason != 'unknown_dex')",
    "swaps_without_time": "count_if(reject_reason IS NULL AND block_ts IS NULL)",
}
# A small batch spends most of its time opening a file per output partition, so spread that work across tasks.
_EXTRACTION_CONF = {
    **CO_PARTITION_CONF,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}


@dataclass(frozen=True)
class ExtractionReport:
    """Counts of distinct logs. Fetched logs are decoded or failed; those of DEXes without a layout count separately."""

    logs_fetched: int
    logs_decoded: int
    logs_failed: int
    logs_of_unknown_dexes: int
    swaps_without_time: int
    swaps_written: int


@dataclass(frozen=True)
class ExtractionResult:
    """The result of a completed append to the swap store.

    Attributes:
        swaps: The newly appended swaps.
        hours: The hours since the Unix epoch that contain those swaps.
        batches: The swap store's last batch number before and after the append; equal if there were no new swaps.
        news: The scope of possible changes to the input tables since the previous extraction.
    """

    report: ExtractionReport
    swaps: DataFrame
    hours: frozenset[int]
    batches: tuple[int, int]
    news: ChangeScope = ChangeScope()


@contextmanager
def extraction(
    warehouse: Warehouse,
    stores: Stores,
    run_no: int | None = None,
    held_topics: Collection[str] = (),
) -> Iterator[ExtractionResult]:
    """Decode the warehouse's logs in one scan, quarantine invalid logs and append the new swaps.

    Block timestamps and stored swaps are read only for the block ranges that contain the logs. The new
    swaps stay cached inside the ``with`` block for downstream steps.

    Args:
        held_topics: Logs with these topics whose address matches no known pool are added to ``held_logs``.
    """
    if get_word_column_types(warehouse.layouts) != get_word_column_types(
        stores.layouts
    ):
        raise ValueError(
            "open the stores with the warehouse's layouts, or the swap store would lack their amounts"
        )
    logs = warehouse.table("chain_logs")
    prev_batch_number = stores.swaps.last_batch().number
    spans, pools = run_concurrently(
        stores.spark, lambda: BlockSpans.of(logs), warehouse.all_pools
    )
    if warehouse.needs_pool_join(spans.n_blocks):
        join_strategy = PoolJoin(
            logs, warehouse.blocks_in(spans), max(spans.n_rows, pools.count())
        )
    else:
        join_strategy = BlockJoin(
            logs, warehouse.blocks_in(spans), spans.n_blocks, spans.n_rows
        )
    if held_topics:
        events = decoding.filter_pool_and_unmatched_logs(
            logs, pools, held_topics, join_strategy.with_pool
        )
    else:
        events = decoding.filter_pool_logs(logs, pools, join_strategy.with_pool)
    decoded = decoding.decode_logs(events, warehouse.layouts, deal=join_strategy.deal)
    classified = join_strategy.with_time(
        join_strategy.with_matches(decoded, _read_stored_keys(stores, spans))
    ).selectExpr(
        *(name for name in stores.swaps.columns if name != "run_no"),
        f"int({'NULL' if run_no is None else run_no}) AS run_no",
        "nvl2(dex, reject_reason, NULL) AS reject_reason",
        "record",
        "reject_reason IS NULL AND is_stored IS NULL AS is_new",
        "is_stray" if held_topics else "false AS is_stray",
    )
    with cached(classified, _EXTRACTION_CONF) as batch:
        totals = _totals(batch)
        new_swaps = batch.filter("is_new").selectExpr(*stores.swaps.columns)
        has_rejects = totals.logs_failed or totals.logs_of_unknown_dexes
        n_written, *_ = run_concurrently(
            stores.spark,
            lambda: stores.swaps.append(new_swaps) if totals.n_new else 0,
            lambda: has_rejects
            and stores.set_aside({"logs": batch}, block_band=[*spans.bands, None]),
            lambda: totals.n_strays and stores.held_logs.add(batch.filter("is_stray")),
        )
        counts = {
            name: totals[name] for name in (*LOG_COUNT_AGGS, "logs_of_unknown_dexes")
        }
        report = ExtractionReport(**counts, swaps_written=n_written)
        log.info("%s", report)
        yield ExtractionResult(
            report,
            new_swaps,
            frozenset(totals.hours),
            (prev_batch_number, stores.swaps.last_batch().number),
        )


def _read_stored_keys(stores: Stores, spans: BlockSpans) -> DataFrame:
    stored_swaps = spans.select(stores.swaps.read(block_band=spans.bands))
    keys = stored_swaps.selectExpr(
        "block_number", *LOG_KEY, "pool_address", "true AS is_stored"
    )
    # Stage the keys: writing to a path invalidates every cache read from it, so the logs would be decoded twice.
    return stage(keys) if stores.swaps.exists() else keys


def _totals(batch: DataFrame) -> Row:
    """Collect a batch's counts and the distinct hours of its new swaps. The time span bounds the number of hours."""
    return batch.agg(
        *aliased_exprs(
            **{
                name: f"{count_sql} FILTER (WHERE dex IS NOT NULL)"
                for name, count_sql in LOG_COUNT_AGGS.items()
            },
            logs_of_unknown_dexes="count_if(reject_reason = 'unknown_dex')",
            n_new="count_if(is_new)",
            n_strays="count_if(is_stray)",
            hours=f"{DISTINCT_HOURS_AGG} FILTER (WHERE is_new)",
        )
    ).collect()[0]


def store_swaps(
    warehouse: Warehouse, stores: Stores, run_no: int | None = None
) -> ExtractionReport:
    """Append the new swaps from all of the warehouse's logs, tagged with ``run_no``."""
    with scratch_scope(), extraction(warehouse, stores, run_no) as result:
        return result.report


def extract_swaps(
    warehouse: Warehouse,
    stores: Stores,
    start: times.Instant,
    end: times.Instant,
    time_zone: str = "UTC",
    pools: DataFrame | None = None,
    run_no: int | None = None,
) -> ExtractionReport:
    """Append the new swaps in a time range for the given ``pools``, or for all pools by default."""
    scoped_warehouse = warehouse if pools is None else warehouse.only_pools(pools)
    blocks, _ = run_concurrently(
        stores.spark,
        lambda: block_range(warehouse.table("chain_blocks"), start, end, time_zone),
        scoped_warehouse.all_pools,
    )
    return store_swaps(scoped_warehouse.only_blocks(blocks), stores, run_no)
