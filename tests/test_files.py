"""Round-trip tests for swap and bar files."""

from __future__ import annotations

from swapbars.operators.rejects import accepted
from swapbars.plans import from_files
from swapbars.plans.pool_index import find_pools
from swapbars.plans.stores import Stores
from swapbars.schemas import BAR_BATCHES_SCHEMA
from swapbars.session import temporary_defaults
from swapbars.sources import bar_files, swap_files
from swapbars.sources.warehouse import Warehouse
from tests.chains import (
    COIN,
    DOLLAR,
    TOPICS,
    V2_POOL,
    ChainBuilder,
    at,
    frame,
    payload,
    tx,
)
from tests.comparing import to_sorted_tuples

V3_HEADER = "transactionHash,amount0,amount1,sqrtPriceX96,liquidity,tick,timestamp"
V2_HEADER = (
    "transactionHash,amount0In,amount1In,amount0Out,amount1Out,sender,to,timestamp"
)


def test_large_series_is_written_as_ordered_part_files_with_headers(spark, tmp_path):
    chain = ChainBuilder()
    for i in range(300):
        chain.swap(300 - i, -(2**200), i)
    chain.log(V2_POOL, TOPICS["v2"], payload(1, 0, 0, 2), block=5000, trader=2**255)
    path = tmp_path / "files"
    small_partition_settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "4096",
    }
    with temporary_defaults(spark, small_partition_settings):
        swap_files.write_swap_files(
            chain.save(spark, tmp_path).dated_log_swaps(), str(path)
        )
        exported_df = swap_files.read_exported_lines(spark, str(path))
        numbered_lines = to_sorted_tuples(
            exported_df.filter("dex = 'three'"), "line_no", "line_text"
        )

    parts = [
        part.read_text().splitlines()
        for part in sorted(path.glob(f"series=three-{COIN}-{DOLLAR}/*.csv"))
    ]
    lines = [line for part in parts for line in part[1:]]
    assert len(parts) > 1 and {part[0] for part in parts} == {V3_HEADER}
    assert [line[:64] for line in lines] == [tx(i) for i in range(300, 0, -1)]
    assert lines[0] == f"{tx(300)},{-(2**200)},299,{2**96},1000,0,2026-03-02 00:00:12"
    assert numbered_lines == list(enumerate(lines, start=1))
    (v2_part,) = path.glob("series=two-*/*.csv")
    assert v2_part.read_text().splitlines() == [
        V2_HEADER,
        f"{tx(301)},1,0,0,2,{tx(0x5E)},{tx(2**255)},",
    ]


def test_legacy_import_preserves_line_order_and_reports_reject_reasons(spark, tmp_path):
    # Synthetic, deliberately malformed lines.
    lines = [
        V3_HEADER,
        f"0x{tx(2)},5,1.5,1,1,-3,2026-03-02 00:00:10",
        "",
        f"{tx(1)},-007, 8,1,1,99999999999,",
        V3_HEADER,
        f"{tx(3)},5,6,1,1",
        f"{tx(0xAB).upper()},5,6,1,1,0,",
        f"{tx(4)},5,6,1,1,0,2026-02-30 00:00:00",
    ]
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "three-A +b-c-D.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "old" / "unheard_of_dex-A-B.csv").write_text(lines[1])
    protocols = ChainBuilder().save(spark, tmp_path).table("protocols")
    parsed_df = swap_files.parse_lines(
        swap_files.read_lines(spark, str(tmp_path / "old")), protocols
    )

    reasons = [
        reason
        for _, _, reason in to_sorted_tuples(
            parsed_df, "dex", "line_id", "reject_reason"
        )
    ]
    assert reasons == [
        None,
        None,
        "bad_field_count",
        "bad_hash",
        "bad_time",
        "unknown_dex",
    ]
    valid_rows = to_sorted_tuples(
        accepted(parsed_df),
        "line_id",
        "pair_label",
        "tx_hash",
        "amount0",
        "amount1",
        "tick",
        "block_ts",
    )
    assert [row[1:] for row in valid_rows] == [
        ("A +b-c-D", tx(2), "5", None, -3, at(10)),
        ("A +b-c-D", tx(1), "-007", None, None, None),
    ]


def test_every_data_line_is_aggregated_or_quarantined(spark, large_tables, tmp_path):
    warehouse = Warehouse(spark, large_tables)
    stores = Stores(spark, str(tmp_path / "out"))
    lines = [
        (line or "").removesuffix("\r")
        for (line,) in to_sorted_tuples(warehouse.table("swap_file_lines"), "line_text")
    ]
    bars_df = from_files.make_bars_by_label(
        warehouse, stores, find_pools(warehouse), "5min", ["n_trades"]
    )
    n_trades = sum(n for (n,) in to_sorted_tuples(bars_df, "n_trades"))
    n_data_lines = sum(line[:16] not in ("", "transactionHash,") for line in lines)
    assert n_trades + stores.quarantine.read().count() == n_data_lines
    assert n_trades > 0.75 * len(lines)


def test_incomplete_bar_file_version_is_ignored(spark, tmp_path):
    bar_folder = bar_files.BarFolder(spark, str(tmp_path / "bars"))
    assert bar_folder.read().isEmpty()
    for digest in ("kept", "unfinished"):
        bar = {
            "row_id": 1,
            "digest": digest,
            "start_ts": at(0),
            "end_ts": at(60),
            "symbol0": ' a/"b", é' * 99,
        }
        bar_folder.write(
            bar_files.with_file_key(
                frame(spark, BAR_BATCHES_SCHEMA, [bar])
            ).withColumnRenamed("row_id", "bar_no")
        )
    (tmp_path / "bars" / "version=2" / "_SUCCESS").unlink()
    assert to_sorted_tuples(bar_folder.read(), "digest", "symbol0", "symbol1") == [
        ("kept", bar["symbol0"], "")
    ]


def test_published_bars_preserve_special_characters_and_double_precision(
    spark, tmp_path
):
    symbols = [' a,"b" ', "ünï/ço-de", "line\nbreak", "back\\slash", "x" * 5000]
    rows = [
        (
            "d",
            at(n),
            at(n + 1),
            symbol,
            None,
            0.1 + 0.2,
            1e-300,
            "two",
            COIN,
            DOLLAR,
            n + 1,
        )
        for n, symbol in enumerate(symbols)
    ]
    bar_files.publish_bars(
        frame(spark, bar_files.PUBLISHED_SCHEMA, rows[::-1]).drop("bar_no"),
        str(tmp_path / "bars"),
    )
    assert (
        to_sorted_tuples(bar_files.read_published_bars(spark, str(tmp_path / "bars")))
        == rows
    )
    (part,) = (tmp_path / "bars").glob("*.csv")
    assert (
        part.read_text()
        .splitlines()[1]
        .startswith("d,2026-03-02 00:00:00,2026-03-02 00:00:01,")
    )
