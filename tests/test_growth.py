"""Data movement and memory use scale with input size, not with pool skew, empty bars or previously stored data."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import closing

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapbars.cli import discover_queries
from swapbars.operators import bars
from swapbars.plans import (
    calculation,
    from_files,
    older_stores,
    result_folder,
    tracking,
)
from swapbars.plans.extraction import extraction, store_swaps
from swapbars.plans.stores import BarSpec, Stores
from swapbars.scale.ordered import OrderedGroups
from swapbars.schemas import CHAIN_LOGS_SCHEMA
from swapbars.session import (
    MAX_BROADCAST_BYTES,
    MAX_TASK_ROWS,
    MAX_WINDOW_ROWS,
    SHUFFLE_PARTITIONS,
    temporary_settings,
)
from swapbars.sources import swap_files
from swapbars.sources.bar_files import BarFolder
from swapbars.sources.plain_files import PlainFiles
from swapbars.sources.warehouse import Warehouse
from swapbars.streaming import aggregates, open_buckets
from swapbars.streaming.stores import BatchSaver
from tests.chains import (
    COIN,
    GEM,
    TOPICS,
    V3_POOL,
    ChainBuilder,
    address,
    at,
    frame,
    tx,
)
from tests.comparing import assert_same_table, to_table, to_sorted_tuples
from tests.sabotage import list_data_files, count_rows, unreadable
from tests.test_plans import explain_plan
from tests.test_result_folder import save_inputs

# With these settings, the blocks from ``make_skewed_chain`` are broadcast but its pools are not.
MANY_POOLS_SETTINGS = {
    MAX_BROADCAST_BYTES.key: 500_000,
    MAX_TASK_ROWS.key: 160,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture
def stores(spark, tmp_path) -> Stores:
    return Stores(spark, str(tmp_path / "out"))


@pytest.fixture
def calls_of(monkeypatch):
    """Return a helper that spies on a function and records the arguments of each call."""

    def spy(target: object, name: str) -> list[tuple]:
        original, calls = getattr(target, name), []
        monkeypatch.setattr(
            target, name, lambda *args: calls.append(args) or original(*args)
        )
        return calls

    return spy


def find_shuffles_on(plan: str, column: str) -> Iterator[str]:
    return (
        node
        for node in plan.split("\n\n")
        if "Arguments: hashpartitioning" in node and f"{column}#" in node
    )


def make_skewed_chain() -> ChainBuilder:
    """Build a chain with many pools, most swaps in one of them, and some duplicate, malformed or unknown-pool logs."""
    chain = ChainBuilder()
    for i in range(2000):
        chain.add_pool(address(0x1000 + i), "three", COIN, GEM)
    for i in range(800):
        sign = (-1) ** i
        pool = V3_POOL.upper() if i % 9 else address(0x1000 + i)
        chain.swap(i // 2, sign * 5, -sign * (i + 1), pool, tick=i % 7, trader=i % 5)
    chain.log(V3_POOL, TOPICS["v3"], "0x", 4)
    chain.swap(None, 1, -2)
    chain.swap(5, 1, -2, address(0xB1))
    chain.rows["chain_logs"] += chain.rows["chain_logs"][::10]
    return chain


def test_finds_first_empty_bar_per_file_without_sorting(spark, tmp_path, calls_of):
    chain = ChainBuilder()
    bar_folder = BarFolder(spark, str(tmp_path / "files"))
    for seconds in (0, 300_000):
        chain.stored(seconds, 1, -2)
    warehouse = chain.save(spark, tmp_path)
    first_per_group_calls = calls_of(from_files, "first_per_group")
    from_files.append_to_bar_files(
        warehouse, bar_folder, warehouse.stored_trades(), "5min"
    )
    assert to_sorted_tuples(bar_folder.read(), "bar_no", "start_ts") == [
        (1, at(0)),
        (2, at(300)),
        (3, at(300_000)),
    ]
    assert "partial_min(start_ts" in explain_plan(first_per_group_calls[0][0])


@pytest.mark.parametrize(
    "name",
    [
        "largest_trades",
        "pool_state_bars",
        "candles_from_logs",
        "token_daily_volumes",
        "wash_trading",
        "swap_slippage",
        "fit_price_impact",
        "trader_fifo_profit",
        "custom_protocol_bars",
    ],
)
def test_log_trades_uses_one_balanced_shuffle_with_many_pools(
    spark, tmp_path, calls_of, name
):
    folder = make_skewed_chain().save(spark, tmp_path).folder
    query = discover_queries()[name]
    expected = to_table(query(spark, folder))
    log_trades_calls = calls_of(Warehouse, "log_trades")
    with temporary_settings(spark, MANY_POOLS_SETTINGS):
        assert_same_table(query(spark, folder), expected)
        trades = log_trades_calls[0][0].log_trades()
        assert (
            expected.num_rows
            and len(list(find_shuffles_on(explain_plan(trades), "tx_hash"))) == 1
        )
        assert (
            max(
                size
                for _, size in trades.groupBy(F.spark_partition_id()).count().collect()
            )
            < 320
        )


@pytest.mark.parametrize("max_window_rows", [100, 10_000], ids=["sliced", "whole"])
@pytest.mark.parametrize(
    "name", ["swap_slippage", "fit_price_impact", "trader_fifo_profit"]
)
def test_window_parallelism_scales_with_trade_count(
    spark, tmp_path, monkeypatch, name, max_window_rows
):
    chain = ChainBuilder()
    pools = [address(0x1000 + i) for i in range(200)]
    for pool in pools:
        chain.add_pool(pool, "three", COIN, GEM)
    for i in range(2000):
        sign, group_id = (-1) ** i, max(i // 8 - 50, 0)
        chain.swap(
            i // 2,
            sign * 5,
            -sign * (i + 1),
            pools[group_id],
            tick=i % 7,
            trader=group_id,
        )
    folder = chain.save(spark, tmp_path).folder
    query = discover_queries()[name]
    expected = to_table(query(spark, folder))
    original_fold = OrderedGroups.fold
    fold_results = []
    monkeypatch.setattr(
        OrderedGroups,
        "fold",
        lambda self, **folds: fold_results.append(original_fold(self, **folds))
        or fold_results[-1],
    )
    partition_settings = {
        SHUFFLE_PARTITIONS: 2,
        MAX_TASK_ROWS.key: 160,
        MAX_WINDOW_ROWS.key: max_window_rows,
    }
    with temporary_settings(spark, partition_settings):
        assert_same_table(query(spark, folder), expected)
        assert expected.num_rows and fold_results[0].is_sliced == (
            max_window_rows == 100
        )
        for groups in fold_results:
            rows_per_task = Counter(
                row.task
                for row in groups.rows.withColumn(
                    "task", F.spark_partition_id()
                ).collect()
            )
            assert rows_per_task.total() == 2000 and max(rows_per_task.values()) < 640


def test_gap_filled_bars_are_written_and_read_in_parallel(spark, stores, tmp_path):
    chain, spec = ChainBuilder(), BarSpec("1min")
    for i in range(40):
        chain.rows["tokens"].append((address(0x100 + i), "GEM", 0, False))
        chain.add_pool(pool := address(0x1000 + i), "three", COIN, address(0x100 + i))
        chain.stored(0, 1, -2, pool)
        chain.stored(6000, 1, -2, pool)
    warehouse = chain.save(spark, tmp_path)
    with temporary_settings(spark, {MAX_TASK_ROWS.key: 500}):
        for parity in (1, 0):
            batch_df = warehouse.table("stored_swaps").filter(f"row_id % 2 = {parity}")
            calculation.calculate_bars(
                warehouse.with_tables(stored_swaps=batch_df), stores, spec
            )
        stored_bars = stores.bars(spec).read()
    assert (
        max(count_rows([file]) for file in list_data_files(stores.bars(spec).path))
        < 1500
    )
    assert stored_bars.rdd.getNumPartitions() >= 8
    expected = bars.fill_gaps(bars.make_bars(warehouse.stored_trades(), "1min"), "1min")
    assert_same_table(stored_bars.select(*expected.columns), expected)


def test_raw_record_is_staged_only_for_quarantined_lines(
    spark, stores, tmp_path, monkeypatch
):
    chain = ChainBuilder()
    path = str(tmp_path / "files")
    record_counts = []
    original_set_aside = Stores.set_aside
    for block in (1, 2, 5000):
        chain.swap(block, 1, -2)

    def count_and_quarantine(self, checked):
        record_counts.append(checked["swap_files"].filter("record IS NOT NULL").count())
        return original_set_aside(self, checked)

    monkeypatch.setattr(Stores, "set_aside", count_and_quarantine)
    warehouse = chain.save(spark, tmp_path)
    swap_files.write_swap_files(warehouse.dated_log_swaps(), path)
    report = from_files.convert_exported_files(warehouse, stores, path, BarSpec())
    assert (record_counts, report.swaps_in_bars) == ([1], 2)
    ((reason, record),) = to_sorted_tuples(
        stores.quarantine.read(), "reject_reason", "record"
    )
    assert reason == "no_time" and '"line_no":3' in record


def test_exported_lines_are_numbered_across_part_files_without_shuffle(spark, tmp_path):
    # The lines are synthetic.
    parts = {
        "part-9.csv": "a\n\nb\r\n",
        "part-10.csv": "",
        "part-11.csv": "c\ntransactionHash,x\nd",
    }
    (folder := tmp_path / f"series=a%2Fb-{COIN}-{GEM}").mkdir()
    for name, content in parts.items():
        (folder / name).write_text(f"transactionHash,x\n{content}")
    lines = swap_files.read_exported_lines(spark, str(tmp_path))
    assert not any(find_shuffles_on(explain_plan(lines), "line_text"))
    assert to_sorted_tuples(lines) == [
        ("a/b", COIN, GEM, line_no, text)
        for line_no, text in enumerate("abcd", start=1)
    ]


def test_result_file_writer_copies_existing_rows_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    chain = ChainBuilder()
    folder = tmp_path / "result"
    writer_input_lines = []
    original_write = PlainFiles.write
    for block in (1, 2, 100):
        chain.swap(block, 1, -2)
    warehouse, requests = save_inputs(spark, chain, tmp_path)
    result_folder.update_folder(
        warehouse, **requests, start=at(0), end=at(60), folder=str(folder)
    )
    initial_lines = (folder / "three-DOLLAR-COIN.csv").read_text().splitlines()

    def write_twice(self, records: DataFrame, order):
        writer_input_lines.extend(text for (text,) in to_sorted_tuples(records, "text"))
        original_write(self, records, order)
        original_write(self, records, order)

    monkeypatch.setattr(PlainFiles, "write", write_twice)
    result_folder.update_folder(
        warehouse, **requests, start=at(0), end=at(2000), folder=str(folder)
    )
    *existing_lines, appended_line = (
        (folder / "three-DOLLAR-COIN.csv").read_text().splitlines()
    )
    assert existing_lines == initial_lines and len(initial_lines) == 3
    assert appended_line in writer_input_lines and set(writer_input_lines).isdisjoint(
        initial_lines[1:]
    )


def test_swap_without_timestamp_is_written_when_labels_are_shuffled(
    spark, tmp_path, as_if_huge
):
    chain = ChainBuilder()
    folder = tmp_path / "result"
    chain.swap(1, 1, -2)
    del chain.rows["chain_blocks"][1]
    warehouse, requests = save_inputs(spark, chain, tmp_path)
    result_folder.update_folder(
        warehouse, **requests, start=at(0), end=at(60), folder=str(folder)
    )
    assert (folder / "three-DOLLAR-COIN.csv").read_text().splitlines()[1:] == [
        f"{tx(1)},1,-2,{2**96},1000,0,"
    ]


@pytest.mark.parametrize("origin", ["1970-01-01", "1970-01-01 00:02"])
def test_late_trade_recomputation_joins_only_swaps_near_its_bucket(
    spark, stores, tmp_path, calls_of, origin
):
    warehouse = make_skewed_chain().save(spark, tmp_path)
    spec = BarSpec(fill_gaps=False, origin=origin)
    with extraction(warehouse, stores) as extracted:
        hours = extracted.hours
    late_trades = warehouse.as_trades(stores.swaps.read().filter("log_index = 300"))
    updater = calculation.BarUpdater(warehouse, stores, spec, late_trades)
    as_trades_calls = calls_of(Warehouse, "as_trades")
    with temporary_settings(spark, MANY_POOLS_SETTINGS):
        recomputed_bars = to_table(updater.remake(updater.trades, hours))
    assert as_trades_calls[0][1].count() <= 100 and recomputed_bars.num_rows == 1
    assert_same_table(recomputed_bars, updater.remake(updater.trades, hours))


def test_swaps_both_new_and_pending_are_processed_once_without_shuffle(
    spark, stores, tmp_path, calls_of
):
    chain, processed_batches = ChainBuilder(), []
    for block in (1, 2, 2, 3):
        chain.swap(block, 1, -2)
    warehouse = chain.save(spark, tmp_path)
    table = stores.bars(BarSpec())
    initial_filters = {
        "chain_logs": "log_index < 3",
        "chain_blocks": "block_number != 2",
        "tokens": "is_stable",
    }
    initial_warehouse = warehouse.with_tables(
        **{
            name: warehouse.table(name).filter(predicate)
            for name, predicate in initial_filters.items()
        }
    )
    staging_calls = calls_of(tracking, "stage_and_measure")

    def record_batch(swaps: DataFrame, _: object) -> int:
        processed_batches.append(
            [index for (index,) in to_sorted_tuples(swaps, "log_index")]
        )
        return 0

    for view in (initial_warehouse, warehouse):
        store_swaps(view, stores)
        tracking.process_pending_swaps(
            view, stores, table, view.scaled_pools(), record_batch
        )
    (swaps,) = (df for df, _ in staging_calls if "tx_hash" in df.columns)
    assert processed_batches == [[1, 2], [1, 2, 3, 4]] and not any(
        find_shuffles_on(explain_plan(swaps), "tx_hash")
    )


def test_trade_in_overlapping_windows_is_staged_once(
    spark, stores, tmp_path, monkeypatch
):
    chain = ChainBuilder()
    volumes = aggregates.sliding_volumes("1H", "15min")
    staged_counts = []
    logs = [chain.swap(block, 1, -2) for block in (1, 2, 3)]
    original_fill = open_buckets.StagingSlot.fill

    def count_and_fill(self, rows: DataFrame) -> str:
        if "side" in rows.columns:
            staged_counts.append(rows.count())
        return original_fill(self, rows)

    monkeypatch.setattr(open_buckets.StagingSlot, "fill", count_and_fill)
    with closing(aggregates.LiveAggregateUpdater(stores, volumes)) as updater:
        BatchSaver(stores, updater.update).save(
            frame(spark, CHAIN_LOGS_SCHEMA, logs), chain.save(spark, tmp_path)
        )
    assert (
        staged_counts == [3]
        and to_sorted_tuples(volumes.table(stores).read(), "n_trades") == [(3,)] * 4
    )


def test_swaps_passed_to_extend_history_twice_are_decoded_once(
    spark, tmp_path, monkeypatch
):
    chain = ChainBuilder()
    original_extend = older_stores.extend_history
    chain.stored(0, 1, -2)
    chain.swap(1, 1, -2, transaction=7)
    folder = chain.save(spark, tmp_path).folder

    def extend_without_logs(stores: Stores, swaps: DataFrame) -> int:
        if stores.history.noted("rows") == 1:
            return original_extend(stores, swaps)
        with unreadable(
            {file for file in list_data_files(folder) if file.stem == "chain_logs"}
        ):
            return original_extend(stores, swaps)

    monkeypatch.setattr(older_stores, "extend_history", extend_without_logs)
    assert to_sorted_tuples(
        discover_queries()["extend_swap_history"](spark, folder), "n_old", "n_new"
    ) == [(1, 1)]


def test_new_swaps_are_not_decoded_again_after_append_to_nonempty_store(
    spark, stores, tmp_path
):
    chain = ChainBuilder()
    for block in (1, 2):
        chain.swap(block, 1, -2)
    warehouse = chain.save(spark, tmp_path)
    store_swaps(
        warehouse.with_tables(
            chain_logs=warehouse.table("chain_logs").filter("log_index = 1")
        ),
        stores,
    )
    with extraction(warehouse, stores) as extracted, unreadable(
        list_data_files(warehouse.folder)
    ):
        assert to_sorted_tuples(extracted.swaps, "log_index") == [(2,)]


def test_overlapping_run_with_many_pools_shuffles_logs_once(spark, stores, tmp_path):
    warehouse = make_skewed_chain().save(spark, tmp_path)
    single_run_stores = Stores(spark, str(tmp_path / "at_once"))
    store_swaps(Warehouse(spark, warehouse.folder), single_run_stores)
    with temporary_settings(
        spark, {**MANY_POOLS_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    ):
        store_swaps(
            warehouse.with_tables(
                chain_logs=warehouse.table("chain_logs").filter("log_index % 2 = 0")
            ),
            stores,
        )
        with extraction(warehouse, stores, held_topics=[TOPICS["v3"]]) as extracted:
            assert (
                len(list(find_shuffles_on(explain_plan(extracted.swaps), "seen_at")))
                == 1
            )
    assert (
        extracted.report.swaps_written == 400
        and count_rows(list_data_files(stores.held_logs.table.path)) == 1
    )
    assert_same_table(stores.swaps.read(), single_run_stores.swaps.read())
    assert_same_table(stores.quarantine.read(), single_run_stores.quarantine.read())
