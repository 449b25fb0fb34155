"""Backfill the stores one block range at a time, checkpointing progress so that an interrupted run can resume."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import astuple
from enum import Enum

from swapbars.operators.blocks import MAX_BLOCK_NUMBER, BlockRange
from swapbars.plans.calculation import refresh_bars
from swapbars.plans.extraction import extraction
from swapbars.plans.stores import BarSpec, Stores
from swapbars.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class BackfillStep(Enum):
    """The step most recently committed for a block range."""

    SKIPPED = "finished earlier"
    SWAPS = "swaps saved"
    BARS = "bars saved"
    FINISHED = "progress saved"


def split_block_ranges(end_blocks: Sequence[int]) -> list[BlockRange]:
    """Split the whole chain into disjoint ranges: one ending at each given block, and one for the remainder."""
    ends = sorted({*end_blocks, MAX_BLOCK_NUMBER})
    return [BlockRange(prev_end + 1, end) for prev_end, end in zip([-1, *ends], ends)]


def iter_backfill_steps(
    warehouse: Warehouse, stores: Stores, spec: BarSpec, ranges: Sequence[BlockRange]
) -> Iterator[tuple[BlockRange, BackfillStep]]:
    """Process the ranges, yielding after each committed step. It is safe to stop at any point.

    Marking a range as finished is the last step, and all earlier steps are idempotent.
    """
    progress = stores.progress(spec)
    finished_ranges = {BlockRange(*row) for row in progress.read().distinct().collect()}
    for block_range in ranges:
        if block_range in finished_ranges:
            yield block_range, BackfillStep.SKIPPED
            continue
        with extraction(warehouse.only_blocks(block_range), stores) as extracted:
            yield block_range, BackfillStep.SWAPS
            refresh_bars(warehouse, stores, spec, extracted)
        yield block_range, BackfillStep.BARS
        progress.append(
            stores.spark.sql(
                "SELECT bigint(?) AS first, bigint(?) AS last",
                args=list(astuple(block_range)),
            )
        )
        yield block_range, BackfillStep.FINISHED


def backfill(
    warehouse: Warehouse, stores: Stores, spec: BarSpec, ranges: Sequence[BlockRange]
) -> None:
    """Write the swaps and bars for all unfinished ranges."""
    for block_range, step in iter_backfill_steps(warehouse, stores, spec, ranges):
        log.info("%s: %s", block_range, step.value)
