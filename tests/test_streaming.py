"""Test that streaming results match a single batch run, regardless of arrival order or restarts."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from swapbars import schemas
from swapbars.operators import bars
from swapbars.operators.trades import priced
from swapbars.plans.stores import BarSpec, Stores
from swapbars.queries import sql
from swapbars.streaming import aggregates, block_times
from swapbars.streaming.board import PriceBoard
from swapbars.streaming.feeds import Replay, run_replays
from swapbars.streaming.sinks import Schedule
from swapbars.streaming.stores import BatchSaver, stream_bars
from tests.chains import TOPICS, V3_DEAR_POOL, V3_POOL, ChainBuilder, at, frame
from tests.comparing import assert_same_table, run_sql, to_sorted_tuples


@pytest.fixture
def chain() -> ChainBuilder:
    rng, chain = random.Random(9), ChainBuilder()
    for _ in range(60):
        chain.swap(
            rng.randrange(700),
            rng.randrange(4),
            -rng.randint(1, 99),
            rng.choice([V3_POOL, V3_DEAR_POOL]),
        )
    chain.swap(5000, 1, -1)
    chain.log(V3_POOL, TOPICS["v3"], "0x", 3)
    return chain


def make_replay(spark, *batches: list[dict]) -> Replay:
    rows = [
        {**log, "batch": batch_id}
        for batch_id, batch in enumerate(batches)
        for log in batch
    ]
    return Replay(
        frame(spark, f"{schemas.CHAIN_LOGS_SCHEMA}, batch INT", rows), "batch"
    )


@pytest.fixture
def scrambled(spark, chain) -> Replay:
    """Return a replay of three overlapping batches, each with logs from across the time range."""
    logs = chain.rows["chain_logs"]
    return make_replay(spark, logs[40:], logs[:25] + logs[50:], logs[15:45] * 2)


def delete_last_commit(checkpoint: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_swap_and_bar_writes_are_idempotent_on_redelivery_and_retry(
    spark, chain, scrambled, tmp_path
):
    warehouse = chain.save(spark, tmp_path)
    stores = Stores(spark, str(tmp_path / "out"))
    spec = BarSpec("7min")
    schedule = Schedule(str(tmp_path / "checkpoint"))
    run_replays(
        stream_bars(scrambled.stream(), warehouse, stores, spec, schedule),
        [scrambled],
        leave=2,
    )
    delete_last_commit(schedule.checkpoint)
    run_replays(
        stream_bars(scrambled.stream(), warehouse, stores, spec, schedule), [scrambled]
    )

    expected = bars.fill_gaps(bars.make_bars(warehouse.log_trades(), "7min"), "7min")
    assert_same_table(stores.bars(spec).read().select(*expected.columns), expected)
    assert (stores.swaps.read().count(), stores.quarantine.read().count()) == (61, 1)


def test_live_candles_are_idempotent_on_redelivery_and_retry(
    spark, chain, scrambled, tmp_path
):
    warehouse = chain.save(spark, tmp_path)
    stores = Stores(spark, str(tmp_path / "out"))
    candles = aggregates.candles("1H")
    schedule = Schedule(str(tmp_path / "checkpoint"))
    run_replays(
        candles.follow(scrambled.stream(), warehouse, stores, schedule),
        [scrambled],
        leave=1,
    )
    delete_last_commit(schedule.checkpoint)
    run_replays(
        candles.follow(scrambled.stream(), warehouse, stores, schedule), [scrambled]
    )

    expected = bars.make_bars(
        priced(warehouse.log_trades()), "1H", candles.measures, by=schemas.PAIR_KEY
    )
    assert_same_table(candles.table(stores).read(), expected)
    assert not Path(schedule.checkpoint, "state").exists()


def test_price_board_keeps_latest_prices_despite_late_or_duplicate_logs(
    spark, chain, scrambled, tmp_path
):
    warehouse = chain.save(spark, tmp_path)
    stores = Stores(spark, str(tmp_path / "out"))
    board = PriceBoard(spark, str(tmp_path / "board"))
    run_replays(
        board.follow(
            scrambled.stream(),
            warehouse,
            stores,
            Schedule(str(tmp_path / "checkpoint")),
        ),
        [scrambled],
    )
    assert_same_table(
        board.read(),
        run_sql(warehouse.folder, sql.load_statement("stream_latest_prices")),
    )


def test_price_board_writes_only_batch_pools_between_full_rewrites(
    spark, chain, tmp_path
):
    warehouse = chain.save(spark, tmp_path)
    board = PriceBoard(spark, str(tmp_path / "board"), batches_per_rewrite=3)
    trades = warehouse.log_trades()
    expected = run_sql(warehouse.folder, sql.load_statement("stream_latest_prices"))
    rows_written = [board.update(trades)]
    for _ in range(4):
        rows_written.append(board.update(trades.filter(trades.pool_address == V3_POOL)))
        assert_same_table(board.read(), expected)
    assert rows_written == [4, 2, 2, 4, 2]


def test_block_time_lookup_skips_unrelated_row_groups(spark, tmp_path):
    chain = ChainBuilder()
    chain.swap(900, 1, -1)
    chain.swap(None, 1, -1)
    warehouse = chain.save(spark, tmp_path)
    stores = Stores(spark, str(tmp_path / "out"))
    blocks_path = Path(warehouse.path_of("chain_blocks"))
    pq.write_table(pq.read_table(blocks_path), blocks_path, row_group_size=100)

    # Corrupt the first row group so that any attempt to read it fails.
    content = blocks_path.read_bytes()
    blocks_path.write_bytes(content[:4] + b"\xff" * 100 + content[104:])
    BatchSaver(stores).save(warehouse.table("chain_logs"), warehouse)
    assert to_sorted_tuples(stores.swaps.read(), "block_ts") == [(at(900 * 12),)]


def test_joins_swaps_to_blocks_regardless_of_arrival_order(
    spark, chain, scrambled, tmp_path
):
    warehouse = chain.save(spark, tmp_path)
    stores = Stores(spark, str(tmp_path / "out"))
    blocks_newest_first = Replay(
        warehouse.table("chain_blocks"),
        "if(block_number < 200, 2, if(block_number < 500, 1, 0))",
    )
    feeds = [scrambled, blocks_newest_first]
    schedule = Schedule(str(tmp_path / "checkpoint"))
    run_replays(
        block_times.match_block_times(
            *(feed.stream() for feed in feeds), warehouse, stores, schedule
        ),
        feeds,
    )
    expected = run_sql(warehouse.folder, sql.load_statement("stream_block_time_match"))
    assert_same_table(block_times.matched_swaps(stores).read(), expected)


def test_large_input_is_split_into_batches_by_byte_limit(spark, tmp_path):
    replay = Replay(spark.range(0, 40, 1, 4), "0")
    batch_sizes = []
    schedule = Schedule(str(tmp_path / "checkpoint"))
    run_replays(
        schedule.for_each_batch(
            replay.stream(1), lambda batch: batch_sizes.append(batch.count())
        ),
        [replay],
    )
    assert batch_sizes == [10] * 4
