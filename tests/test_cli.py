"""Check that the different CLI workflows produce the same bars."""

from __future__ import annotations

import shutil

import pytest

from swapbars import cli
from swapbars.operators import bars
from swapbars.plans.stores import FIRST_DAY, BarSpec, Stores
from swapbars.sources.bar_files import BarFolder
from swapbars.sources.csv_files import csv_writer
from tests.chains import (
    COIN,
    DOLLAR,
    GEM,
    V3_DEAR_POOL,
    V3_POOL,
    ChainBuilder,
    at,
    bar_digest,
    tx,
)
from tests.comparing import assert_same_table, to_sorted_tuples

SPEC = BarSpec.priced("5min")
REQUEST_ARGS = "--factories @factories --pairs @token_pairs"
PERIOD_ARGS = "--start 2026-03-02T08:00 --end 2026-03-03 --time-zone UTC+8"


@pytest.fixture
def warehouse(spark, tmp_path):
    chain = ChainBuilder()
    for block, pool in ((30, V3_POOL), (2, V3_DEAR_POOL), (2, V3_POOL), (90, V3_POOL)):
        chain.swap(block, block, -7, pool)
    saved_warehouse = chain.save(spark, tmp_path)
    for name in ("factories", "token_pairs"):
        csv_writer(saved_warehouse.table(name)).save(str(tmp_path / name))
    return saved_warehouse


@pytest.fixture
def command(warehouse, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""

    def run(command_line: str) -> None:
        cli.main(
            [
                *command_line.replace("@", f"{tmp_path}/").split(),
                "--tables",
                warehouse.folder,
            ],
            warehouse.spark,
        )

    return run


@pytest.fixture
def assert_has_the_bars(warehouse, tmp_path):
    def check(folder: str) -> None:
        expected_df = bars.make_bars(
            warehouse.log_trades(), SPEC.interval, SPEC.measures
        )
        stored_df = Stores(warehouse.spark, str(tmp_path / folder)).bars(SPEC).read()
        assert stored_df.count() == 3
        assert_same_table(stored_df.select(*expected_df.columns), expected_df)

    return check


def test_convert_rebuilds_bars_from_exported_files(
    command, assert_has_the_bars, tmp_path
):
    command(f"run {REQUEST_ARGS} {PERIOD_ARGS} --priced --output @first")
    command("export --priced --output @first --to @csv")
    (pair_file,) = (tmp_path / "csv" / "bars").glob(f"pair={COIN}-{DOLLAR}/*.csv")
    assert (
        pair_file.read_text().splitlines()[0]
        == "transactionHashHash,starttime,endtime,token0,token1,volume,price"
    )

    command("convert --swap-files @csv/swaps --priced --output @second")
    assert_has_the_bars("second")


def test_convert_resolves_legacy_files_by_label_and_quarantines_invalid_rows(
    spark, command, assert_has_the_bars, tmp_path
):
    (tmp_path / "old").mkdir()
    lines = [
        f"{tx(n)},{block},-7,1,1,0,{at(12 * block)}\n"
        for n, block in enumerate((30, 2, 2, 90), 1)
    ]
    (tmp_path / "old" / "three-DOLLAR-COIN.csv").write_text(
        "".join(lines) + f"{tx(5)},1,1,1,1,0,\n"
    )
    (tmp_path / "old" / "three-NO-NAME.csv").write_text(lines[0])
    (tmp_path / "index.csv").write_text(
        f"header,,,,,,\nthree,,{DOLLAR},DOLLAR,{COIN},COIN,{V3_POOL}\n"
    )
    command("convert --swap-files @old --index @index.csv --priced --output @out")
    assert_has_the_bars("out")
    quarantined_df = Stores(spark, str(tmp_path / "out")).quarantine.read()
    assert to_sorted_tuples(quarantined_df, "reject_reason") == [
        ("no_time",),
        ("unknown_label",),
    ]


def test_stages_run_separately_and_support_custom_interval_and_origin(
    spark, command, assert_has_the_bars, tmp_path
):
    command(f"search {REQUEST_ARGS} --output @out")
    command(f"extract {PERIOD_ARGS} --output @out")
    command("calculate --priced --output @out")
    assert_has_the_bars("out")
    for origin, starts in (
        (FIRST_DAY, (0, 420, 840)),
        ("2026-03-02T00:01", (-360, 60, 480, 900)),
    ):
        command(f"calculate --interval 7min --origin {origin} --output @out")
        stored_df = (
            Stores(spark, str(tmp_path / "out"))
            .bars(BarSpec("7min", origin=origin))
            .read()
        )
        assert to_sorted_tuples(stored_df, "start_ts") == [
            (at(start),) for start in starts
        ]


def test_search_writes_misses_and_trace_writes_request_statuses(
    spark, command, tmp_path
):
    (tmp_path / "pairs.csv").write_text(
        f"a,b,c,d\n{COIN},{DOLLAR},C,D\n{GEM},{COIN},G,C\n0x1,{COIN},X,C\n"
    )
    command(
        "search --factories @factories --pairs @pairs.csv --output @out --misses @misses"
    )
    misses_df = spark.read.csv(str(tmp_path / "misses"), header=True)
    expected_misses = [
        ("three", "3000", GEM),
        ("three", "500", GEM),
        ("two", None, GEM),
    ]
    assert to_sorted_tuples(misses_df, "dex", "fee", "token_a") == expected_misses
    command(
        f"trace --factories @factories --pairs @pairs.csv {PERIOD_ARGS} --to @trace"
    )
    requests_df = spark.read.csv(str(tmp_path / "trace" / "requests"), header=True)
    assert to_sorted_tuples(requests_df, "status", "n_missed") == [
        ("bad_address", "0"),
        ("no_pool", "3"),
        ("ok", "0"),
    ]


def test_extend_appends_idempotently_and_preserves_existing_bars(
    spark, command, tmp_path
):
    existing_files = {
        "COIN-DOLLAR-5min.csv": f"token0,token1,volume,price\n{bar_digest(1)},{at(300)},{at(600)},COIN,DOLLAR,9,3",
        "COIN-DOLLAR-1min.csv": "symbol0,symbol1,volume0,volume1"
        + f"\nsame,{at(0)},{at(60)},COIN,DOLLAR,1,2" * 2,
    }
    (tmp_path / "bars").mkdir()
    for name, content in existing_files.items():
        (tmp_path / "bars" / name).write_text(
            f"transactionHashHash,starttime,endtime,{content}\n"
        )
    command(f"extract {PERIOD_ARGS} --output @out")
    for _ in range(2):
        command("extend --bar-files @bars --output @out")
        bars_df = BarFolder(spark, str(tmp_path / "bars")).read()
        assert to_sorted_tuples(
            bars_df, "interval_seconds", "bar_no", "digest", "volume1", "volume"
        ) == [
            (60, 1, "same", 2.0, None),
            (60, 2, "same", 2.0, None),
            (300, 1, bar_digest(1), None, 9.0),
            (300, 2, bar_digest(2, 3), 14.0, None),
            (300, 3, bar_digest(), 0.0, None),
            (300, 4, bar_digest(4), 7.0, None),
        ]
    assert all(
        content in (tmp_path / "bars" / name).read_text()
        for name, content in existing_files.items()
    )


def test_backfill_produces_expected_bars(command, assert_has_the_bars):
    command(f"fill {PERIOD_ARGS} --blocks-per-step 600 --priced --output @out")
    assert_has_the_bars("out")


def test_follow_processes_feed_until_caught_up(
    command, assert_has_the_bars, warehouse, tmp_path
):
    (tmp_path / "feed").mkdir()
    shutil.copy(warehouse.path_of("chain_logs"), tmp_path / "feed")
    command("follow --feed @feed --until-caught-up --priced --output @out")
    assert_has_the_bars("out")


def test_built_in_query_writes_result(spark, command, tmp_path):
    command("query attach_swap_topic --to @result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3
