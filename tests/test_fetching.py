"""Fetches in any order and with any overlap give the same result as a single fetch. All replies are synthetic."""

from __future__ import annotations

import random

from swapbars.operators import ranges
from swapbars.operators.blocks import BlockRange
from swapbars.plans.fetching import FetchFolder
from swapbars.schemas import NODE_REPLIES_SCHEMA
from swapbars.sources.node import Node
from tests.chains import TOPICS, V3_POOL, at, frame
from tests.comparing import to_sorted_tuples
from tests.sabotage import dying_before_finish
from tests.test_node import (
    START,
    make_stub_transport,
    make_log_entry,
    make_header_responses,
    make_log_filter,
    make_reply,
)


def make_log_reply(
    reply_id: int, from_block: int, to_block: int, entries: list | None
) -> dict:
    return make_reply(
        reply_id,
        "eth_getLogs",
        entries,
        address=V3_POOL,
        from_block=from_block,
        to_block=to_block,
    )


def collect_coverage(folder: FetchFolder) -> list[tuple]:
    return to_sorted_tuples(folder.coverage().drop("address"))


def test_requests_only_failed_and_new_ranges(spark, tmp_path):
    folder = FetchFolder(spark, str(tmp_path))
    saved_replies = [
        make_log_reply(1, 0, 9, [make_log_entry(1, 5)]),
        make_log_reply(2, 10, 19, None),
        make_log_reply(3, 20, 29, []),
    ]
    folder.add_replies(frame(spark, NODE_REPLIES_SCHEMA, saved_replies))
    assert collect_coverage(folder) == [
        (0, 9, 1, 1, 1),
        (10, 19, None, 0, 0),
        (20, 29, 1, 0, 0),
    ]

    pools = frame(
        spark,
        "pool_address STRING, swap_topic STRING",
        [*[(V3_POOL, TOPICS["v3"])] * 2, ("other", None)],
    )
    responses = {
        **make_header_responses(50),
        make_log_filter(10, 19): [make_log_entry(2, 19)],
        make_log_filter(30, 39): [make_log_entry(3, 30), make_log_entry(4, 39)],
    }
    folder.add_from_node(
        Node(make_stub_transport(responses), 1, attempts=1),
        pools,
        BlockRange(25, 39),
        10,
    )
    for block_range in (BlockRange(25, 39), BlockRange(48, 47)):
        folder.add_from_node(
            Node(make_stub_transport({}), 1, attempts=1), pools, block_range, 10
        )
    assert collect_coverage(folder) == [
        (0, 9, 1, 1, 1),
        (10, 19, 2, 1, 0),
        (20, 29, 1, 0, 0),
        (30, 39, 2, 2, 0),
    ]


def test_range_is_marked_fetched_only_after_logs_are_stored(spark, tmp_path):
    folder = FetchFolder(spark, str(tmp_path))
    replies = frame(
        spark, NODE_REPLIES_SCHEMA, [make_log_reply(1, 0, 9, [make_log_entry(1, 5)])]
    )
    with dying_before_finish(folder.table("chain_logs")):
        folder.add_replies(replies)
    assert folder.fetched.read().isEmpty()
    for _ in range(2):
        folder.add_replies(replies)
    assert collect_coverage(folder) == [(0, 9, 1, 1, 1)]


def test_keeps_latest_reply_regardless_of_fetch_order(spark, tmp_path):
    def make_replies(reply_id: int, block: str | None, seconds: int) -> list[dict]:
        header = {"number": "0x5", "timestamp": hex(START + seconds)}
        logs = [make_log_entry(1, 5, blockNumber=block), make_log_entry(2, 6)]
        return [
            make_log_reply(reply_id, 0, 9, logs),
            make_reply(reply_id + 1, "eth_getBlockByNumber", header),
        ]

    folder = FetchFolder(spark, str(tmp_path))
    snapshots = []
    for replies in (
        make_replies(10, None, 1),
        make_replies(20, "0x5", 2),
        make_replies(40, "0x5", 2),
        make_replies(30, "0x7", 3),
    ):
        folder.add_replies(frame(spark, NODE_REPLIES_SCHEMA, replies))
        snapshots.append(
            to_sorted_tuples(folder.dated_logs(), "block_number", "block_ts")
        )
    assert snapshots == [[(None, None), (6, None)], *[[(5, at(2)), (6, None)]] * 3]
    assert (
        folder.table("chain_logs").read_batches().filter("data IS NOT NULL").count()
        == 3
    )


def test_range_containment_and_row_counts_match_brute_force(spark, either_strategy):
    rng = random.Random(3)
    starts = [
        (rng.choice("ab"), rng.randrange(-50, 300), n)
        for n in rng.sample(range(200), 200)
    ]
    rows = [
        (address, start, start + rng.choice([0, 1, 7, 8, 30]), n)
        for address, start, n in starts
    ] + [("a", 0, 2**62, 150.5)]
    contained = [
        row
        for row in rows
        if any(
            other[0] == row[0]
            and other[1] <= row[1]
            and row[2] <= other[2]
            and other[3] < row[3]
            for other in rows
        )
    ]
    assert to_sorted_tuples(
        ranges.find_contained_ranges(
            frame(spark, f"{ranges.RANGE_SCHEMA}, n DOUBLE", rows), "n"
        )
    ) == sorted(contained)

    disjoint_ranges = [
        ("a", start, start + size)
        for start, size in zip(range(0, 400, 20), [0, 5, 19, 19] * 5)
    ]
    points_df = frame(
        spark,
        "address STRING, block_number BIGINT, n INT",
        [*starts, ("a", None, 0), (None, 0, 0)],
    )
    counts_df = ranges.count_rows_in_ranges(
        frame(spark, ranges.RANGE_SCHEMA, disjoint_ranges), points_df, odd="n % 2 = 1"
    )
    odd_blocks = [block for address, block, n in starts if address == "a" and n % 2]
    assert to_sorted_tuples(counts_df) == [
        (*row, sum(row[1] <= block <= row[2] for block in odd_blocks))
        for row in disjoint_ranges
    ]
