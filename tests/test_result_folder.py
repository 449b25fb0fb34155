"""Tests for incremental updates to named CSV files in the result folder. Labels and existing files are synthetic."""

from __future__ import annotations

import csv

import pytest

from swapbars import cli
from swapbars.plans.result_folder import INDEX_FILE, update_folder
from swapbars.sources.csv_files import csv_writer
from swapbars.sources.plain_files import PlainFiles
from tests.chains import (
    COIN,
    DOLLAR,
    V3_DEAR_POOL,
    ChainBuilder,
    arrow_table,
    at,
    bar_digest,
    tx,
)
from tests.comparing import to_sorted_tuples

SWAP_HEADER = "transactionHash,amount0,amount1,sqrtPriceX96,liquidity,tick,timestamp"


def make_swap_line(transaction: int, seconds: int | None) -> str:
    return f"{tx(transaction)},1,-2,{2**96},1000,0,{'' if seconds is None else at(seconds)}"


def save_inputs(spark, chain: ChainBuilder, tmp_path):
    warehouse = chain.save(spark, tmp_path)
    for name in ("factories", "token_pairs"):
        csv_writer(warehouse.table(name)).save(str(tmp_path / name))
    return warehouse, {
        "factories_csv": str(tmp_path / "factories"),
        "pairs_csv": str(tmp_path / "token_pairs"),
    }


def test_update_folder_appends_to_files_with_special_characters_and_reports_invalid_names(
    spark, tmp_path
):
    chain = ChainBuilder()
    folder = tmp_path / "result"
    chain.rows["tokens"][0] = (COIN, '.é:*,"\n', 0, False)
    chain.rows["token_pairs"] += [
        (COIN, DOLLAR, *labels)
        for labels in (("DOLLAR", "COIN"), (None, "_ x"), ("a/b", ""))
    ]
    for block, transaction in ((2, 1), (1, 2), (4, 3), (80, 4), (81, 5)):
        chain.swap(block, 1, -2, transaction=transaction)
    chain.swap(82, 1, -2, V3_DEAR_POOL, transaction=4)
    del chain.rows["chain_blocks"][4]
    warehouse, input_paths = save_inputs(spark, chain, tmp_path)
    runs = [
        update_folder(
            warehouse, **input_paths, start=at(0), end=at(end), folder=str(folder)
        )
        for end in (960, 999, 999)
    ]

    assert [(run.swaps_added, run.bars_added) for run in runs] == [
        (8, 3),
        (2, 1),
        (0, 0),
    ]
    assert to_sorted_tuples(runs[-1].unwritable) == [("three-a/b-.csv", 6)]
    swap_files = ["three-DOLLAR-COIN.csv", "three--_ x.csv"]
    bar_file = '.é:*,"\n-DOLLAR-5min.csv'
    assert {file.name for file in folder.iterdir()} == {
        INDEX_FILE,
        bar_file,
        *swap_files,
    }
    expected_lines = [
        SWAP_HEADER,
        *(
            make_swap_line(*swap)
            for swap in ((2, 12), (1, 24), (3, None), (4, 960), (5, 972))
        ),
    ]
    assert all(
        (folder / name).read_text().splitlines() == expected_lines
        for name in swap_files
    )
    with open(folder / bar_file, newline="") as file:
        rows = [
            (row["transactionHashHash"], row["starttime"], row["symbol0"])
            for row in csv.DictReader(file)
        ]
    expected_bars = (((2, 1), 0), ((), 300), ((4,), 900), ((4, 5, 4), 900))
    assert rows == [
        (bar_digest(*transactions), str(at(start)), '.é:*,"\n')
        for transactions, start in expected_bars
    ]
    assert len((folder / INDEX_FILE).read_text().splitlines()) == 1 + 4 * 3


def test_publish_preserves_existing_rows_and_unrelated_files(spark, tmp_path):
    chain = ChainBuilder()
    folder = tmp_path / "result"
    for block in (1, 30):
        chain.swap(block, 1, -2)
    existing_bar = f"{bar_digest(1)},{at(0)},{at(300)},COIN,DOLLAR,9.50,3"
    duplicate_bars = f"{existing_bar}\n{existing_bar}"
    existing_files = {
        INDEX_FILE: "outdated\n",
        "notes.csv": "anything\r\n",
        "three-DOLLAR-COIN.csv": f"{SWAP_HEADER}\r\n{tx(1)},n/a,,,,,\r\n\r\n",
        "COIN-DOLLAR-5min.csv": f"transactionHashHash,starttime,endtime,token0,token1,volume,price\n{duplicate_bars}",
    }
    folder.mkdir()
    for name, content in existing_files.items():
        (folder / name).write_text(content)
    warehouse, input_paths = save_inputs(spark, chain, tmp_path)
    options = "--factories {factories_csv} --pairs {pairs_csv} --start 2026-03-02 --end 2026-03-03".format(
        **input_paths
    )
    cli.main(
        [
            "publish",
            *options.split(),
            "--to",
            str(folder),
            "--tables",
            warehouse.folder,
        ],
        spark,
    )

    assert (folder / "notes.csv").read_bytes() == b"anything\r\n"
    assert "outdated" not in (folder / INDEX_FILE).read_text()
    assert (
        folder / "three-DOLLAR-COIN.csv"
    ).read_text() == f"{SWAP_HEADER}\n{tx(1)},n/a,,,,,\n{make_swap_line(2, 360)}\n"
    assert (folder / "COIN-DOLLAR-5min.csv").read_text().splitlines() == [
        "transactionHashHash,starttime,endtime,token0,token1,volume,price,symbol0,symbol1,volume0,volume1",
        f"{existing_bar},,,,",
        f"{bar_digest(2)},{at(300)},{at(600)},,,,,COIN,DOLLAR,1.0,2.0",
    ]


def test_task_failure_during_write_leaves_file_unchanged(spark, tmp_path):
    def iter_batches_then_fail():
        yield from arrow_table(
            "file_name STRING, text STRING", [("a.csv", "new")] * 5000
        ).to_batches()
        raise InterruptedError

    (tmp_path / "a.csv").write_text("old\n")
    with pytest.raises(InterruptedError):
        list(PlainFiles(spark, str(tmp_path))._write(iter_batches_then_fail()))
    assert {file.name: file.read_text() for file in tmp_path.iterdir()} == {
        "a.csv": "old\n"
    }
