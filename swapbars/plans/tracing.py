"""Trace each requested pair through the pipeline to diagnose missing bars."""

from __future__ import annotations

from pyspark.sql import DataFrame

from swapbars.functions import aliased_exprs, times
from swapbars.operators.blocks import BlockRange, block_range, with_block_time
from swapbars.operators.pools import resolve_pools
from swapbars.operators.rejects import accepted
from swapbars.plans.pool_index import (
    validate_inputs,
    with_request_files,
    write_missed_lookups,
)
from swapbars.scale.joins import join_group_aggregates
from swapbars.scale.scratch import stage
from swapbars.schemas import PAIR_KEY
from swapbars.session import run_concurrently
from swapbars.sources.csv_files import csv_writer, read_csv
from swapbars.sources.warehouse import Warehouse

_REQUEST_STATUS = """CASE WHEN reject_reason IS NOT NULL THEN 'bad_address'
                  WHEN n_pools = 0 THEN 'no_pool'
                  WHEN n_known = 0 THEN 'unknown_pool'
                  WHEN n_swaps = 0 THEN 'no_swaps'
                  WHEN n_trades = 0 THEN 'no_trades'
                  ELSE 'ok'
             END"""


def trace_requests(
    warehouse: Warehouse,
    *,
    factories_csv: str,
    pairs_csv: str,
    start: times.Instant,
    end: times.Instant,
    folder: str,
    time_zone: str = "UTC",
) -> DataFrame:
    """Write unmatched pool lookups to ``misses`` and every request with its status to ``requests``, as CSV.

    Returns the requests, read back from the written files.
    """
    request_warehouse = with_request_files(warehouse, factories_csv, pairs_csv)
    status_df = _with_request_status(
        request_warehouse,
        block_range(warehouse.table("chain_blocks"), start, end, time_zone),
    )
    run_concurrently(
        warehouse.spark,
        lambda: write_missed_lookups(request_warehouse, f"{folder}/misses"),
        lambda: csv_writer(status_df).save(f"{folder}/requests"),
    )
    return read_csv(warehouse.spark, f"{folder}/requests", status_df.schema)


def _with_request_status(warehouse: Warehouse, blocks: BlockRange) -> DataFrame:
    factories, requests = validate_inputs(warehouse).values()
    rules = accepted(factories)
    pairs = accepted(requests).select(*PAIR_KEY).distinct()
    hits = stage(
        resolve_pools(rules, pairs, warehouse.table("pool_registry"))
        .groupBy(*PAIR_KEY, "pool_address")
        .count()
    )
    pair_counts = (
        hits.join(
            _count_pool_activity(warehouse.only_pools(hits).only_blocks(blocks)),
            "pool_address",
            "left",
        )
        .groupBy(*PAIR_KEY)
        .agg(
            *aliased_exprs(
                n_hits="sum(count)",
                n_pools="count(*)",
                n_known="count(n_swaps)",
                n_swaps="sum(n_swaps)",
                n_trades="sum(n_trades)",
            )
        )
    )
    requests_with_counts = join_group_aggregates(
        requests, pair_counts, PAIR_KEY, "left"
    ).fillna(0)
    return requests_with_counts.selectExpr(
        "token_a",
        "token_b",
        f"if(reject_reason IS NULL, {rules.count()} - n_hits, 0) AS n_missed",
        "n_pools",
        "n_swaps",
        "n_trades",
        f"{_REQUEST_STATUS} AS status",
    )


def _count_pool_activity(warehouse: Warehouse) -> DataFrame:
    """Return ``n_swaps`` and ``n_trades`` for every known pool."""
    pools = warehouse.known_pools(with_tokens=True)
    swaps = with_block_time(warehouse.swaps_of(pools), warehouse.table("chain_blocks"))
    is_trade = "block_ts IS NOT NULL AND decimals0 + decimals1 IS NOT NULL"
    counts = swaps.groupBy("pool_address").agg(
        *aliased_exprs(n_swaps="count(*)", n_trades=f"count_if({is_trade})")
    )
    return counts.join(
        pools.select("pool_address").distinct(), "pool_address", "right"
    ).fillna(0)
