"""Test that a micro-batch's I/O, state size and metrics do not depend on earlier batches."""

from __future__ import annotations

from contextlib import closing
from dataclasses import asdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from swapbars.operators import bars
from swapbars.operators.blocks import BLOCKS_PER_BAND
from swapbars.plans.extraction import store_swaps
from swapbars.plans.stores import BarSpec, Stores
from swapbars.schemas import CHAIN_LOGS_SCHEMA, POOL_CONTRACTS_SCHEMA
from swapbars.session import MAX_LIST_ROWS, temporary_settings
from swapbars.streaming import aggregates
from swapbars.streaming.block_times import BlockMatcher, matched_swaps
from swapbars.streaming.feeds import run_replays
from swapbars.streaming.open_buckets import LiveBarUpdater
from swapbars.streaming.recording import BatchRecorder
from swapbars.streaming.sinks import Schedule
from swapbars.streaming.stores import BatchSaver, stream_bars, stream_swaps
from tests.chains import (
    COIN,
    GEM,
    TOPICS,
    V3_DEAR_POOL,
    V3_POOL,
    ChainBuilder,
    address,
    arrow_table,
    at,
    frame,
)
from tests.comparing import assert_same_table, to_sorted_tuples
from tests.sabotage import list_data_files, count_rows, unreadable
from tests.test_streaming import make_replay, delete_last_commit

SPEC = BarSpec.priced("5min")
BLOCKS_PER_BUCKET = 25


@pytest.fixture
def stores(spark, tmp_path) -> Stores:
    return Stores(spark, str(tmp_path / "out"))


@pytest.fixture
def open_buckets(stores):
    updater = LiveBarUpdater(stores, SPEC, lateness="5min")
    yield updater
    updater.close()


def assert_has_all_bars(warehouse, stores: Stores) -> None:
    expected = bars.make_bars(warehouse.log_trades(), SPEC.interval, SPEC.measures)
    assert_same_table(stores.bars(SPEC).read().select(*expected.columns), expected)


@pytest.mark.parametrize("n_earlier", [1, 100])
def test_unknown_pool_batch_io_is_independent_of_backlog_size(
    spark, stores, tmp_path, n_earlier
):
    chain = ChainBuilder()
    unknown_pool = address(0xB1)
    late_pool = address(0xB2)
    logs = [
        chain.swap(block, 1, -2, pool)
        for block, pool in enumerate((late_pool, unknown_pool, V3_POOL, unknown_pool))
    ]
    warehouse = chain.save(spark, tmp_path)
    saver = BatchSaver(stores)
    held_logs = stores.held_logs
    saver.save(frame(spark, CHAIN_LOGS_SCHEMA, logs[:1]), warehouse)
    # Simulate the other earlier batches by adding their wait list entries directly.
    for batch_id in range(1, n_earlier):
        held_logs.add(
            spark.sql(
                f"SELECT '{address(0x1000 + batch_id)}' pool_address, '' record, now() seen_at"
            )
        )

    with unreadable(existing_files := list_data_files(stores.folder)):
        saver.save(frame(spark, CHAIN_LOGS_SCHEMA, logs[1:3]), warehouse)
    assert count_rows(list_data_files(stores.folder) - existing_files) == 2

    def register_pool(pool: str) -> None:
        chain.add_pool(pool, "three", COIN, GEM)
        pq.write_table(
            arrow_table(POOL_CONTRACTS_SCHEMA, chain.rows["pool_contracts"]),
            warehouse.path_of("pool_contracts"),
        )

    register_pool(address(0xB3))
    saver.save(frame(spark, CHAIN_LOGS_SCHEMA, []), warehouse)
    register_pool(late_pool)
    (bucket_dir,) = {
        file.parent
        for file in existing_files
        if late_pool in pq.read_table(file)["pool_address"].to_pylist()
    }
    with unreadable(
        {
            file
            for file in list_data_files(held_logs.table.path)
            if file.parent != bucket_dir
        }
    ):
        saver.save(frame(spark, CHAIN_LOGS_SCHEMA, logs[3:]), warehouse)
    assert to_sorted_tuples(stores.swaps.read(), "pool_address", "seen_at") == [
        (V3_POOL, at(25)),
        (late_pool, at(1)),
    ]


def test_block_matching_skips_headers_and_swaps_in_other_partitions(
    spark, stores, tmp_path
):
    chain = ChainBuilder()
    schema = f"{CHAIN_LOGS_SCHEMA}, block_ts TIMESTAMP"
    blocks = [1, 2, 5 * BLOCKS_PER_BAND, 5 * BLOCKS_PER_BAND + 1]
    logs = [chain.swap(block, 1, -2) for block in blocks]
    headers = [{"block_number": block, "block_ts": at(12 * block)} for block in blocks]
    matcher = BlockMatcher(chain.save(spark, tmp_path), stores)
    matcher.save(frame(spark, schema, [*logs[:2], headers[0]]))
    with unreadable(list_data_files(stores.folder)):
        matcher.save(frame(spark, schema, [*logs[2:], headers[2]]))
        matcher.save(frame(spark, schema, [logs[2], *headers[2:]]))
    matcher.save(frame(spark, schema, headers[:2]))
    assert to_sorted_tuples(matched_swaps(stores).read(), "block_number") == [
        (block,) for block in blocks
    ]


def test_on_time_batches_skip_stored_swaps_and_evict_closed_buckets(
    spark, stores, open_buckets, tmp_path
):
    chain = ChainBuilder()
    # Each batch adds an out-of-order swap to the previous batch's bucket and opens the next bucket.
    bucket_starts = range(BLOCKS_PER_BUCKET, 7 * BLOCKS_PER_BUCKET, BLOCKS_PER_BUCKET)
    on_time_batches = [
        [chain.swap(start - 20, 1, -start, V3_DEAR_POOL), chain.swap(start + 9, 2, -3)]
        for start in bucket_starts
    ]
    late_log = chain.swap(BLOCKS_PER_BUCKET, 1, -1)
    warehouse = chain.save(spark, tmp_path)
    saver = BatchSaver(stores, open_buckets.update)
    state_sizes = []
    with pytest.MonkeyPatch.context() as patch:
        for reader in ("swaps_around", "swaps_since", "dated_swaps"):
            patch.delattr(Stores, reader)
        for previous_logs, logs in zip([[], *on_time_batches], on_time_batches):
            saver.save(frame(spark, CHAIN_LOGS_SCHEMA, previous_logs + logs), warehouse)
            state_sizes.append(open_buckets.n_buckets)
    assert state_sizes == [2, 3, 3, 3, 3, 3]
    saver.save(frame(spark, CHAIN_LOGS_SCHEMA, [late_log]), warehouse)
    assert_has_all_bars(warehouse, stores)


@pytest.mark.parametrize(
    "aggregate",
    [aggregates.candles("5min"), aggregates.sliding_volumes("10min", "5min")],
)
def test_live_aggregates_read_stored_swaps_only_for_late_trades(
    spark, stores, tmp_path, aggregate
):
    chain = ChainBuilder()
    bucket_starts = range(BLOCKS_PER_BUCKET, 6 * BLOCKS_PER_BUCKET, BLOCKS_PER_BUCKET)
    on_time_batches = [
        [chain.swap(start - 20, 1, -start), chain.swap(start + 9, 2, -3)]
        for start in bucket_starts
    ]
    late_log = chain.swap(1, 1, -1)
    warehouse = chain.save(spark, tmp_path)
    state_sizes = []
    with closing(
        aggregates.LiveAggregateUpdater(stores, aggregate, lateness="5min")
    ) as updater:
        saver = BatchSaver(stores, updater.update)
        with pytest.MonkeyPatch.context() as patch:
            for reader in ("swaps_around", "swaps_since", "dated_swaps"):
                patch.delattr(Stores, reader)
            for previous_logs, logs in zip([[], *on_time_batches], on_time_batches):
                saver.save(
                    frame(spark, CHAIN_LOGS_SCHEMA, previous_logs + logs), warehouse
                )
                state_sizes.append(updater.n_buckets)
        saver.save(frame(spark, CHAIN_LOGS_SCHEMA, [late_log]), warehouse)
    expected = aggregate.summarize(aggregate.in_periods(warehouse.log_trades()))
    assert 0 < state_sizes[-1] == state_sizes[-2] < expected.count()
    assert_same_table(
        aggregate.table(stores).read().select(*expected.columns), expected
    )


def test_price_alerts_include_trades_from_before_restart(spark, stores, tmp_path):
    chain = ChainBuilder()
    alerts = aggregates.price_alerts("5min")
    logs = [chain.swap(block, 1, -block) for block in (1, 2, 3)]
    warehouse = chain.save(spark, tmp_path)
    for batch, expected in ((logs[:2], []), (logs[2:], [(3, pytest.approx(3))])):
        with closing(aggregates.LiveAggregateUpdater(stores, alerts)) as updater:
            BatchSaver(stores, updater.update).save(
                frame(spark, CHAIN_LOGS_SCHEMA, batch), warehouse
            )
        assert (
            to_sorted_tuples(alerts.table(stores).read(), "n_trades", "swing")
            == expected
        )


def test_bucket_exceeding_state_limit_is_recomputed_from_store(
    spark, stores, open_buckets, tmp_path
):
    chain = ChainBuilder()
    logs = [chain.swap(block, 1, -block) for block in (4, 2, 3, 1, 30, 5)]
    warehouse = chain.save(spark, tmp_path)
    saver = BatchSaver(stores, open_buckets.update)
    with temporary_settings(spark, {MAX_LIST_ROWS.key: 3}):
        for offset in (0, 2, 4):
            saver.save(
                frame(spark, CHAIN_LOGS_SCHEMA, logs[offset : offset + 2]), warehouse
            )
    assert_has_all_bars(warehouse, stores)


def test_swap_reprocessed_after_late_block_is_added_to_state_once(
    spark, stores, open_buckets, tmp_path
):
    chain = ChainBuilder()
    logs = [chain.swap(1, 1, -price) for price in (2, 3, 4)]
    warehouse = chain.save(spark, tmp_path)
    saver = BatchSaver(stores, open_buckets.update)
    for log, block_filter in zip(logs, ("true", "block_number != 1", "true")):
        blocks = warehouse.table("chain_blocks").filter(block_filter)
        saver.save(
            frame(spark, CHAIN_LOGS_SCHEMA, [log]),
            warehouse.with_tables(chain_blocks=blocks),
        )
    assert_has_all_bars(warehouse, stores)


def test_state_is_released_when_stream_stops(spark, stores, tmp_path):
    chain = ChainBuilder()
    recorder = BatchRecorder(stores)
    replay = make_replay(spark, [chain.swap(1, 1, -2)])
    schedule = Schedule(str(tmp_path / "checkpoint"))
    run_replays(
        stream_bars(
            replay.stream(),
            chain.save(spark, tmp_path),
            stores,
            SPEC,
            schedule,
            recorder=recorder,
        ),
        [replay],
    )
    assert recorder.wait() and not spark.streams.active


def test_batch_metrics_sum_to_single_run_totals_across_restart(spark, stores, tmp_path):
    chain = ChainBuilder()
    schedule = Schedule(str(tmp_path / "checkpoint"))
    rows = [chain.swap(block, 1, -2) for block in (1, 5000, None, 2, 3)]
    rows += [
        chain.log(V3_POOL, TOPICS["v3"], "0x", 4),
        chain.swap(5, 1, -2, address(0xB1)),
    ]
    warehouse = chain.save(spark, tmp_path)
    replay = make_replay(spark, rows[:1], rows[:4], rows[2:])

    first_recorder = BatchRecorder(stores)
    second_recorder = BatchRecorder(stores)
    run_replays(
        stream_swaps(
            replay.stream(), warehouse, stores, schedule, recorder=first_recorder
        ),
        [replay],
        leave=1,
    )
    assert first_recorder.wait() and to_sorted_tuples(
        first_recorder.read(), "batch_id", "logs_fetched"
    ) == [(0, 1), (1, 3)]
    # Simulate a crash after the second batch is written but before it is recorded or committed.
    delete_last_commit(schedule.checkpoint)
    max(Path(stores.folder, "stream_batches").rglob("*.json")).unlink()
    run_replays(
        stream_swaps(
            replay.stream(), warehouse, stores, schedule, recorder=second_recorder
        ),
        [replay],
    )
    assert second_recorder.wait() and to_sorted_tuples(
        second_recorder.read(), "batch_id", "logs_fetched"
    ) == [(0, 1), (1, 3), (2, 2)]

    totals = dict(to_sorted_tuples(second_recorder.summary()))
    assert totals.pop("logs_held") == 1
    assert (
        totals.items()
        <= asdict(
            store_swaps(warehouse, Stores(spark, str(tmp_path / "at_once")))
        ).items()
    )
