"""End-to-end pipeline: run all three stages to build and store bars for a catalog, pairs, period and interval."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from swapbars.functions import aliased_exprs, times
from swapbars.operators.blocks import BlockRange, block_range, with_block_time
from swapbars.plans.calculation import refresh_bars
from swapbars.plans.extraction import LOG_COUNT_AGGS, ExtractionReport, extraction
from swapbars.plans.pool_index import (
    SearchReport,
    build_pool_index,
    validate_inputs,
    find_pools,
    compute_search_counts,
    with_request_files,
)
from swapbars.plans.stores import BarSpec, Stores
from swapbars.plans.tracking import UpdateReport
from swapbars.scale.scratch import stage
from swapbars.schemas import SERIES_KEY
from swapbars.session import run_concurrently
from swapbars.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RunResult:
    """Per-stage metrics and the full contents of the bar store after the run."""

    search: SearchReport
    extraction: ExtractionReport
    calculation: UpdateReport
    bars: DataFrame


def run(
    warehouse: Warehouse,
    *,
    factories_csv: str,
    pairs_csv: str,
    start: times.Instant,
    end: times.Instant,
    output_folder: str,
    time_zone: str = "UTC",
    spec: BarSpec = BarSpec(),
    clip: bool = False,
) -> RunResult:
    """Find the requested pools, store their swaps for a period, and refresh their bars.

    Runs are idempotent: repeated or overlapping runs give the same result as one run over the combined period. The
    bars cover all stored swaps, including those written by other commands. Bars of other specs are not modified.

    Args:
        warehouse: The chain data: logs, blocks, pools, tokens and protocols.
        time_zone: The time zone of ``start`` and ``end``, unless they specify their own.
        spec: The interval and the measures of the bars.
        clip: Exclude the first block at or after ``end``, which is otherwise included and may start a new bar.
    """
    stores = Stores(warehouse.spark, output_folder, warehouse.layouts)
    search, blocks, _ = run_concurrently(
        warehouse.spark,
        lambda: build_pool_index(
            with_request_files(warehouse, factories_csv, pairs_csv), stores
        ),
        lambda: block_range(warehouse.table("chain_blocks"), start, end, time_zone),
        warehouse.scaled_pools,
    )
    if clip:
        blocks = BlockRange(blocks.first, blocks.last - 1)

    with extraction(
        warehouse.only_pools(stores.pool_index.read()).only_blocks(blocks), stores
    ) as extracted:
        calculation = refresh_bars(warehouse, stores, spec, extracted)
    return RunResult(search, extracted.report, calculation, stores.bars(spec).read())


def compute_dry_run_metrics(
    warehouse: Warehouse, blocks: BlockRange, interval: times.Interval
) -> DataFrame:
    """Return ``metric`` and ``total`` rows for a run against empty stores, without reading or writing any store."""
    index = stage(find_pools(warehouse).select("pool_address"))
    counts = [
        compute_search_counts(validate_inputs(warehouse), index),
        _count_logs(warehouse.only_pools(index).only_blocks(blocks), interval),
    ]
    return reduce(
        DataFrame.unionByName,
        (df.unpivot([], df.columns, "metric", "total") for df in counts),
    )


def _count_logs(warehouse: Warehouse, interval: times.Interval) -> DataFrame:
    decoded = warehouse.decoded_logs(warehouse.known_pools(with_tokens=True))
    logs = with_block_time(decoded, warehouse.table("chain_blocks"))
    is_scaled_swap = "reject_reason IS NULL AND decimals0 + decimals1 IS NOT NULL"
    bucket = f"if({is_scaled_swap}, floor(unix_seconds(block_ts) / {times.interval_seconds(interval)}), NULL)"
    aggs = {
        **LOG_COUNT_AGGS,
        "swaps_in_bars": f"count({bucket})",
        "bars": f"max({bucket}) - min({bucket}) + 1",
    }
    per_series = logs.groupBy(*SERIES_KEY).agg(*aliased_exprs(**aggs))
    return per_series.agg(
        *aliased_exprs(**{name: f"coalesce(sum({name}), 0)" for name in aggs})
    )
