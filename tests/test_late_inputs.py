"""Block timestamps, pools and decimals that arrive after their logs yield the same bars as a single clean run."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from swapbars.operators import bars
from swapbars.plans.calculation import refresh_bars
from swapbars.plans.extraction import extraction
from swapbars.plans.stores import FIRST_DAY, BarSpec, Stores
from swapbars.plans.tracking import UpdateReport, get_wait_lists
from swapbars.schemas import CHAIN_LOGS_SCHEMA, INPUT_TABLE_SCHEMAS
from swapbars.streaming.feeds import Replay, run_replays
from swapbars.streaming.sinks import Schedule
from swapbars.streaming.stores import BatchSaver, stream_bars
from tests.chains import (
    COIN,
    GEM,
    V3_DEAR_POOL,
    V3_POOL,
    ChainBuilder,
    address,
    arrow_table,
    at,
    frame,
)
from tests.comparing import assert_same_table, to_sorted_tuples
from tests.sabotage import list_data_files, dying_before_finish, count_rows, unreadable

SPEC = BarSpec()
DAY = 86_400


@pytest.fixture
def chain() -> ChainBuilder:
    """Build swaps whose late inputs are: none (1), block (2), pool (3), decimals (4), block and decimals (5)."""
    chain, gem_pool = ChainBuilder(), address(0xB1)
    chain.add_pool(gem_pool, "three", COIN, GEM)
    for block, pool in (
        (3, V3_POOL),
        (2, V3_POOL),
        (1, V3_DEAR_POOL),
        (400, gem_pool),
        (2, gem_pool),
        (900, V3_POOL),
    ):
        chain.swap(block, 1, -2, pool)
    return chain


def write_lookup_tables(warehouse, chain: ChainBuilder, *, lacking: tuple = ()) -> None:
    """Overwrite the block, pool and token tables, excluding rows whose first column is in ``lacking``."""
    for name in ("chain_blocks", "pool_contracts", "tokens"):
        rows = [row for row in chain.rows[name] if row[0] not in lacking]
        pq.write_table(
            arrow_table(INPUT_TABLE_SCHEMAS[name], rows), warehouse.path_of(name)
        )


def run(
    warehouse, stores: Stores, logs: list[dict], spec: BarSpec = SPEC
) -> UpdateReport:
    warehouse.refresh()
    batch_warehouse = warehouse.with_tables(
        chain_logs=frame(warehouse.spark, CHAIN_LOGS_SCHEMA, logs)
    )
    with extraction(batch_warehouse, stores) as extracted:
        return refresh_bars(batch_warehouse, stores, spec, extracted)


def assert_matches_clean_run(warehouse, stores: Stores) -> None:
    expected = bars.fill_gaps(
        bars.make_bars(warehouse.log_trades(), SPEC.interval), SPEC.interval
    )
    assert_same_table(stores.bars(SPEC).read().select(*expected.columns), expected)
    assert to_sorted_tuples(stores.swaps.read(), "log_index") == [
        (n,) for n in range(1, 7)
    ]
    assert all(
        wait_list.waiting().isEmpty()
        for wait_list in (*get_wait_lists(stores.bars(SPEC)).values(), stores.held_logs)
    )


def test_picks_up_late_inputs_between_runs(spark, chain, tmp_path):
    warehouse = chain.save(spark, tmp_path)
    stores = Stores(spark, str(tmp_path / "out"))
    logs = chain.rows["chain_logs"]
    write_lookup_tables(warehouse, chain, lacking=(2, V3_DEAR_POOL, GEM))
    assert run(warehouse, stores, logs[:5]) == UpdateReport(
        1, swaps_without_time=2, swaps_without_decimals=1
    )
    write_lookup_tables(warehouse, chain, lacking=(GEM,))
    assert run(warehouse, stores, logs[2:3]) == UpdateReport(
        1, swaps_without_time=0, swaps_without_decimals=1
    )
    write_lookup_tables(warehouse, chain)
    run(warehouse, stores, logs[5:])
    assert_matches_clean_run(warehouse, stores)


@pytest.mark.parametrize("dies_at", ["swaps", "bars", "mark", "wait list"])
def test_next_run_recovers_from_failed_run(spark, chain, tmp_path, dies_at):
    warehouse = chain.save(spark, tmp_path)
    stores = Stores(spark, str(tmp_path / "out"))
    logs = chain.rows["chain_logs"]
    tables = {
        "swaps": stores.swaps,
        "wait list": get_wait_lists(stores.bars(SPEC))["block_number"].table,
    }
    write_lookup_tables(warehouse, chain, lacking=(2, GEM))
    with dying_before_finish(
        tables.get(dies_at, stores.bars(SPEC)), after=dies_at == "mark"
    ):
        run(warehouse, stores, logs[:5])
    write_lookup_tables(warehouse, chain)
    run(warehouse, stores, logs if dies_at == "swaps" else logs[5:])
    assert_matches_clean_run(warehouse, stores)


def test_picks_up_late_inputs_between_micro_batches(spark, chain, tmp_path):
    warehouse = chain.save(spark, tmp_path)
    stores = Stores(spark, str(tmp_path / "out"))
    log_replay = Replay(warehouse.table("chain_logs"), "if(log_index < 6, 0, 1)")
    write_lookup_tables(warehouse, chain, lacking=(2, V3_DEAR_POOL, GEM))
    log_replay.release()
    query = stream_bars(
        log_replay.stream(),
        warehouse,
        stores,
        SPEC,
        Schedule(str(tmp_path / "checkpoint")),
    )
    query.processAllAvailable()
    assert to_sorted_tuples(stores.bars(SPEC).read(), "n_trades") == [(1,)]
    write_lookup_tables(warehouse, chain)
    run_replays(query, [log_replay])
    assert_matches_clean_run(warehouse, stores)


def test_late_block_backfill_skips_unrelated_row_groups(spark, tmp_path):
    chain = ChainBuilder()
    logs = [chain.swap(block, 1, -1) for block in (1, 2, 3)]
    warehouse = chain.save(spark, tmp_path)
    stores = Stores(spark, str(tmp_path / "out"))
    write_lookup_tables(warehouse, chain, lacking=(2,))
    assert run(warehouse, stores, logs[:2]).swaps_without_time == 1

    # Corrupt the distant block's pages, but leave the row group statistics intact so a scan can skip them.
    path = warehouse.path_of("chain_blocks")
    blocks = [(900_000, at(99 * DAY)), *chain.rows["chain_blocks"][:5]]
    pq.write_table(
        arrow_table(INPUT_TABLE_SCHEMAS["chain_blocks"], blocks), path, row_group_size=1
    )
    with open(path, "r+b") as file:
        file.seek(len(b"PAR1"))
        file.write(b"\xff" * 16)
    saver = BatchSaver(
        stores,
        lambda batch_warehouse, extracted: refresh_bars(
            batch_warehouse, stores, SPEC, extracted
        ),
    )
    saver.save(frame(spark, CHAIN_LOGS_SCHEMA, logs[2:]), warehouse)
    assert to_sorted_tuples(stores.bars(SPEC).read(), "n_trades") == [(3,)]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        warehouse.table("chain_blocks").select("block_number").collect()


def test_series_keeps_first_day_bucket_origin_across_runs(spark, tmp_path):
    chain = ChainBuilder()
    spec = BarSpec("7min", fill_gaps=False, origin=FIRST_DAY)
    chain.rows["chain_blocks"] = [(0, at(500)), (1, at(DAY))]
    logs = [chain.swap(block, 1, -1) for block in range(2)]
    warehouse = chain.save(spark, tmp_path)
    stores = Stores(spark, str(tmp_path / "out"))
    for log in logs:
        run(warehouse, stores, [log], spec)
    assert to_sorted_tuples(stores.bars(spec).read(), "start_ts") == [
        (at(420),),
        (at(205 * 420),),
    ]


@pytest.mark.parametrize("days", [1, 30])
def test_single_swap_batch_writes_one_bar_regardless_of_history_size(
    spark, tmp_path, days
):
    chain = ChainBuilder()
    chain.rows["chain_blocks"] = list(
        enumerate(map(at, (0, days * DAY - 900, days * DAY - 600, days * DAY - 300)))
    )
    logs = [chain.swap(block, 1, -1) for block in range(4)]
    warehouse = chain.save(spark, tmp_path)
    stores = Stores(spark, str(tmp_path / "out"))
    run(warehouse, stores, logs[:2])
    run(warehouse, stores, logs[2:3])

    def list_bar_files() -> set:
        return {
            file
            for file in list_data_files(stores.bars(SPEC).path)
            if file.parent.name.startswith("day=")
        }

    with unreadable(existing_files := list_bar_files()):
        assert run(warehouse, stores, logs[3:]).rows_written == 1
    assert count_rows(list_bar_files() - existing_files) == 1
    assert to_sorted_tuples(
        stores.bars(SPEC).read().selectExpr("count(*)", "sum(n_trades)")
    ) == [(288 * days, 4)]
