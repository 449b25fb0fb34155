"""Tests for timestamp-to-block lookups and block gap detection."""

from __future__ import annotations

import pytest

from swapbars import schemas
from swapbars.operators import audits, blocks
from tests.chains import V2_POOL, V3_POOL, ChainBuilder, at, frame
from tests.comparing import to_sorted_tuples

WEEK = 7 * 86400


@pytest.fixture
def timeline(spark):
    return frame(
        spark,
        schemas.CHAIN_BLOCKS_SCHEMA,
        [(0, at(100)), (1, at(112)), (5, at(136)), (90_000, at(WEEK))],
    )


def test_timestamp_resolves_to_next_block_not_nearest(spark, timeline):
    expected = {
        -WEEK: 0,
        50: 0,
        112: 1,
        113: 5,
        137: 90_000,
        3 * 86400: 90_000,
        WEEK + 1: 90_001,
        2 * WEEK: 90_001,
    }
    targets = [at(seconds) for seconds in expected]
    assert blocks.find_first_blocks_at_or_after(timeline, targets) == list(
        expected.values()
    )

    joined_df = blocks.asof_join_next_block(
        frame(spark, "target_ts TIMESTAMP", [(target,) for target in targets * 2]),
        timeline,
    )
    wait_seconds = [WEEK + 100, 50, 0, 23, WEEK - 137, 4 * 86400, None, None]
    assert to_sorted_tuples(
        joined_df, "target_ts", "block_number", "wait_seconds"
    ) == list(zip(targets, expected.values(), wait_seconds))


def test_block_range_applies_time_zone_and_rejects_reversed_period(timeline):
    assert blocks.block_range(
        timeline, "2026-03-02 08:01:41", "2026-03-02 08:02", "UTC+8"
    ) == blocks.BlockRange(1, 5)
    with pytest.raises(ValueError):
        blocks.block_range(timeline, at(5), at(1))


def test_gaps_count_only_distinct_logs_within_timeline(spark, timeline):
    chain = ChainBuilder()
    first_gap_swaps = ((2, V3_POOL), (4, V3_POOL.upper()), (4, V2_POOL))
    for block, pool in (
        *first_gap_swaps,
        (1, V2_POOL),
        (None, V2_POOL),
        (99_999, V2_POOL),
    ):
        chain.swap(block, 1, -1, pool)
    logs_df = frame(spark, schemas.CHAIN_LOGS_SCHEMA, chain.rows["chain_logs"] * 2)
    assert to_sorted_tuples(audits.find_block_gaps(timeline, logs_df)) == [
        (2, 4, 3, at(112), at(136), 3, 2),
        (6, 89_999, 89_994, at(136), at(WEEK), 0, 0),
    ]
