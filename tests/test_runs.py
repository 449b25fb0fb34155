"""Tests that end-to-end runs produce the same output when repeated, overlapped, or interrupted and resumed."""

from __future__ import annotations

import pytest

from swapbars.layouts import BUILT_IN_LAYOUTS, TokenFlow, SwapLayout, PayloadWord
from swapbars.plans import backfill, full_run, older_stores
from swapbars.plans.calculation import rebuild_bars, refresh_bars
from swapbars.plans.extraction import ExtractionReport, extract_swaps, store_swaps
from swapbars.plans.stores import BarSpec, Stores
from swapbars.queries.runs import run_summary
from swapbars.sources.csv_files import csv_writer
from swapbars.sources.warehouse import Warehouse
from swapbars.streaming.stores import BatchSaver
from tests.chains import (
    COIN,
    DOLLAR,
    GEM,
    TOPICS,
    V3_DEAR_POOL,
    V3_POOL,
    ChainBuilder,
    address,
    at,
    bar_digest,
    payload,
)
from tests.comparing import to_sorted_tuples


@pytest.fixture
def warehouse(spark, tmp_path):
    """A warehouse with trades in 5-minute buckets 0, 3 (twice), 6 and 10, a swap with no timestamp and two invalid logs."""
    chain = ChainBuilder()
    for block, pool in (
        (1, V3_POOL),
        (80, V3_DEAR_POOL),
        (90, V3_POOL),
        (150, V3_POOL),
        (250, V3_POOL),
        (85, V3_POOL),
    ):
        chain.swap(block, 1, -2, pool)
    del chain.rows["chain_blocks"][85]
    chain.log(V3_POOL, TOPICS["v3"], "0x", 82)
    chain.swap(None, 1, -2)
    chain.rows["chain_logs"] *= 2
    return chain.save(spark, tmp_path)


@pytest.fixture
def run(warehouse, tmp_path):
    csv_paths = {
        name: str(tmp_path / f"{name}.csv") for name in ("factories", "token_pairs")
    }
    for name, path in csv_paths.items():
        csv_writer(warehouse.table(name)).save(path)

    def run_pipeline(start: int, end: int, **options) -> full_run.RunResult:
        input_paths = {
            "factories_csv": csv_paths["factories"],
            "pairs_csv": csv_paths["token_pairs"],
        }
        period = {"start": at(start), "end": at(end)}
        return full_run.run(
            warehouse,
            **input_paths,
            **period,
            output_folder=str(tmp_path / "out"),
            **options,
        )

    return run_pipeline


def expected_bars() -> list[tuple]:
    txs_by_bucket = {0: [1], 3: [2, 3], 6: [4], 10: [5]}
    return [
        (
            at(300 * n),
            len(txs_by_bucket.get(n, [])),
            bar_digest(*txs_by_bucket.get(n, [])),
        )
        for n in range(11)
    ]


def test_out_of_order_runs_produce_gap_free_history(spark, run, tmp_path):
    assert to_sorted_tuples(run(900, 1000).bars, "start_ts", "digest") == [
        (at(900), bar_digest(2))
    ]
    later_run = run(2900, 3100)
    assert (later_run.calculation.rows_written, later_run.bars.count()) == (7, 8)
    assert (
        to_sorted_tuples(run(0, 2000).bars, "start_ts", "n_trades", "digest")
        == expected_bars()
    )

    stores = Stores(spark, str(tmp_path / "out"))
    tables = (
        stores.pool_index,
        stores.swaps,
        stores.quarantine,
        stores.bars(BarSpec()),
    )
    rows_before = [to_sorted_tuples(table.read()) for table in tables]
    assert run(0, 4000).extraction == ExtractionReport(
        8, 6, 2, 0, swaps_without_time=1, swaps_written=0
    )
    assert [to_sorted_tuples(table.read()) for table in tables] == rows_before
    assert to_sorted_tuples(stores.quarantine.read(), "reject_reason") == [
        ("no_block",),
        ("short_payload",),
    ]


def test_bars_include_swaps_stored_by_runs_with_other_intervals(spark, run, tmp_path):
    run(0, 1000)
    run(1000, 1800, spec=BarSpec("1H"))
    assert (
        to_sorted_tuples(run(2900, 4000).bars, "start_ts", "n_trades", "digest")
        == expected_bars()
    )
    assert to_sorted_tuples(
        Stores(spark, str(tmp_path / "out")).bars(BarSpec("1H")).read(), "n_trades"
    ) == [(4,)]


def test_run_without_new_swaps_includes_extracted_and_streamed_swaps(
    spark, warehouse, run, tmp_path
):
    stores = Stores(spark, str(tmp_path / "out"))
    run(900, 1000)
    extract_swaps(warehouse, stores, at(0), at(1500))
    BatchSaver(stores).save(warehouse.table("chain_logs"), warehouse)
    rerun = run(900, 1000)
    assert (
        rerun.extraction.swaps_written == 0
        and rerun.calculation.swaps_without_time == 1
    )
    assert (
        to_sorted_tuples(rerun.bars, "start_ts", "n_trades", "digest")
        == expected_bars()
    )
    assert refresh_bars(warehouse, stores, BarSpec()).rows_written == 0
    rebuild_bars(warehouse, stores, BarSpec())
    assert to_sorted_tuples(stores.bars(BarSpec()).read()) == to_sorted_tuples(
        rerun.bars
    )


def test_deduplicates_logs_with_different_arrival_times(
    spark, tmp_path, either_strategy
):
    chain = ChainBuilder()
    logs = [
        chain.swap(1, 1, -2),
        chain.swap(None, 1, -2),
        chain.log(V3_POOL, TOPICS["v3"], "0x", 1),
    ]
    chain.rows["chain_logs"] += [
        {**log, "seen_at": at(seconds)} for log in logs for seconds in (5, 500)
    ]
    warehouse = chain.save(spark, tmp_path)
    stores = Stores(spark, str(tmp_path / "out"))
    assert store_swaps(warehouse, stores) == ExtractionReport(
        3, 1, 2, 0, 0, swaps_written=1
    )
    assert store_swaps(warehouse, stores).swaps_written == 0
    assert to_sorted_tuples(stores.swaps.read(), "block_ts", "seen_at") == [
        (at(12), at(5))
    ]
    assert stores.quarantine.read().count() == 2


def test_run_summary_matches_hand_computed_counts(spark, tmp_path):
    chain = ChainBuilder()
    gem_pool = address(0xB1)
    unrequested_pool = address(0xB2)
    day_seconds = 86_400
    # The period maps to blocks 1 through 6, with block 6 falling after the end time. Block 4 is missing.
    block_times = {
        0: -1,
        1: 0,
        2: 299,
        3: 900,
        5: 4 * day_seconds - 1,
        6: 4 * day_seconds + 5,
        7: 4 * day_seconds + 17,
    }
    chain.rows["chain_blocks"] = [
        (block, at(seconds)) for block, seconds in block_times.items()
    ]
    chain.rows["tokens"][1] = (GEM, "GEM", None, False)
    chain.rows["factories"] += [
        ("", *chain.rows["factories"][0][1:]),
        (*chain.rows["factories"][0][:3], "other()"),
    ]
    chain.rows["token_pairs"] += [
        (COIN, DOLLAR, "again", None),
        (GEM, COIN, None, None),
        ("0x1", COIN, None, None),
    ]
    chain.rows["pool_registry"].append(
        (chain.rows["factories"][1][1], COIN, GEM, 500, gem_pool)
    )
    chain.add_pool(gem_pool, "three", COIN, GEM, 500)
    chain.add_pool(unrequested_pool, "three", GEM, DOLLAR, 500)
    for block in (0, 1, 2, 4, 6, 7, None):
        chain.swap(block, 1, -2)
    for pool in (V3_DEAR_POOL, gem_pool, unrequested_pool):
        chain.swap(3, 1, -2, pool)
    for topic, block in ((TOPICS["v3"], 5), (TOPICS["v3"], 7), (TOPICS["v2"], 5)):
        chain.log(V3_POOL, topic, "0x", block)
    chain.rows["chain_logs"] *= 2
    assert dict(
        to_sorted_tuples(run_summary(spark, chain.save(spark, tmp_path).folder))
    ) == {
        "factories_rejected": 2,
        "pairs_rejected": 1,
        "pools_found": 3 + 3 + 1,
        "pools_missed": 2,
        "logs_fetched": 8,
        "logs_decoded": 6,
        "logs_failed": 2,
        "swaps_without_time": 1,
        "swaps_in_bars": 4,
        "bars": 4 * 288 + 1,
    }


def test_end_block_is_included_unless_clipped(run):
    assert run(1700, 1800, clip=True).bars.isEmpty()
    assert to_sorted_tuples(run(1700, 1800).bars, "start_ts") == [(at(1800),)]


def test_backfill_interrupted_between_swaps_and_bars_resumes_from_disk(
    spark, warehouse, tmp_path
):
    stores = Stores(spark, str(tmp_path / "out"))
    spec = BarSpec()
    ranges = backfill.split_block_ranges([85])
    steps = backfill.iter_backfill_steps(warehouse, stores, spec, ranges)
    while next(steps) != (ranges[1], backfill.BackfillStep.SWAPS):
        pass
    steps.close()
    assert (stores.swaps.read().count(), stores.bars(spec).read().count()) == (6, 4)

    resumed_steps = [
        step.name
        for _, step in backfill.iter_backfill_steps(warehouse, stores, spec, ranges)
    ]
    assert resumed_steps == ["SKIPPED", "SWAPS", "BARS", "FINISHED"]
    assert (
        to_sorted_tuples(stores.bars(spec).read(), "start_ts", "n_trades", "digest")
        == expected_bars()
    )
    assert stores.swaps.read().count() == 6


def test_custom_layout_swaps_are_stored_with_amounts(spark, tmp_path):
    words = (PayloadWord("delta0", signed=True), PayloadWord("delta1", signed=True))
    layouts = (
        *BUILT_IN_LAYOUTS,
        SwapLayout("netted", words, flows=(TokenFlow("delta0"), TokenFlow("delta1"))),
    )
    chain = ChainBuilder()
    pool = address(0xA7)
    topic = "0x" + "55" * 32
    chain.rows["protocols"].append(("plain", "netted", topic))
    chain.add_pool(pool, "plain", COIN, DOLLAR)
    chain.log(pool, topic, payload(-2, 7), block=1)
    warehouse = Warehouse(spark, chain.save(spark, tmp_path).folder, layouts)
    output_folder = str(tmp_path / "out")

    with pytest.raises(ValueError, match="layouts"):
        store_swaps(warehouse, Stores(spark, output_folder))
    stores = Stores(spark, output_folder, layouts)
    store_swaps(warehouse, stores)
    for _ in range(2):
        rebuild_bars(warehouse, stores, BarSpec())
        assert to_sorted_tuples(
            stores.bars(BarSpec()).read(), "dex", "volume0", "volume1"
        ) == [("plain", 2.0, 7.0)]


def test_deduplication_by_tx_hash_skips_later_pools_and_stored_transactions(
    spark, tmp_path
):
    chain = ChainBuilder()
    for transaction, pool in (
        (1, V3_DEAR_POOL),
        (1, V3_POOL),
        (1, V3_POOL),
        (2, V3_DEAR_POOL),
    ):
        chain.swap(1, 1, -1, pool, transaction=transaction)
    warehouse = chain.save(spark, tmp_path)
    stores = Stores(spark, str(tmp_path / "out"))
    for expected in ([False, True, True, True], [False] * 4):
        flagged_df = older_stores.append_by_transaction(
            warehouse, stores, warehouse.dated_log_swaps()
        )
        assert [
            appended
            for _, appended in to_sorted_tuples(flagged_df, "log_index", "appended")
        ] == expected
    assert stores.swaps.read().count() == 3
