"""Tests for factory catalog validation, token pair validation and pool discovery."""

from __future__ import annotations

import json

from swapbars.operators import pools
from swapbars.plans.pool_index import SearchReport, build_pool_index
from swapbars.plans.stores import Stores
from swapbars.queries.discovery import load_factory_catalog
from swapbars.queries import discovery
from swapbars.sources import csv_files
from tests.chains import (
    COIN,
    DOLLAR,
    GEM,
    GET_PAIR,
    V2_FACTORY,
    V2_POOL,
    V3_FACTORY,
    ChainBuilder,
    abi,
    address,
    frame,
    get_pool,
)
from tests.comparing import to_sorted_tuples


def test_catalog_rows_round_trip_through_csv_and_get_first_applicable_reject_reason(
    spark, tmp_path
):
    # The malformed values are intentional, synthetic test data.
    valid_abi = abi("getPair")
    cases = [
        (
            ' sü,"ß"\r\n\\ ',
            f" {V2_FACTORY.upper()} ",
            abi("other", "getPair").replace(", ", ",\n"),
            GET_PAIR,
            2,
            None,
        ),
        ("", "0x1", None, None, None, "no_dex"),
        (None, None, None, None, None, "no_dex"),
        ("b", V2_FACTORY[:-1], valid_abi, "x", 1, "bad_address"),
        ("c", V2_FACTORY, valid_abi, get_pool(100), 1, "bad_call"),
        ("d", V2_FACTORY, valid_abi, "__import__('os').getcwd()", 1, "bad_call"),
        ("e", V2_FACTORY, valid_abi, get_pool(500), 1, "bad_abi"),
        ("f", V2_FACTORY, valid_abi[:-1], GET_PAIR, None, "bad_abi"),
        ("g", V2_FACTORY, valid_abi[1:-1], GET_PAIR, None, "bad_abi"),
        ("h", V2_FACTORY, valid_abi[:-1] + ", 5]", GET_PAIR, None, "bad_abi"),
        ("i", V2_FACTORY, valid_abi[:-1] + ", null]", GET_PAIR, None, "bad_abi"),
        ("j", V2_FACTORY, valid_abi + " and more", GET_PAIR, None, "bad_abi"),
        ("k", V2_FACTORY, "[]", GET_PAIR, 0, "bad_abi"),
        ("l\rm", V2_FACTORY, "[{}]", GET_PAIR, 1, "bad_abi"),
        ("#n", V2_FACTORY, valid_abi, GET_PAIR, 1, None),
    ]
    chain = ChainBuilder()
    chain.rows["factories"] = [case[:4] for case in cases]
    catalog_df = discovery.load_factory_catalog(
        spark, chain.save(spark, tmp_path).folder
    )
    expected = [
        (dex or None, n_abi_entries, reason) for dex, *_, n_abi_entries, reason in cases
    ]
    assert sorted(
        to_sorted_tuples(catalog_df, "dex", "n_abi_entries", "reject_reason"), key=str
    ) == sorted(expected, key=str)


def test_csv_columns_are_read_by_position_regardless_of_header_and_line_ending(
    spark, tmp_path
):
    path = tmp_path / "pair.csv"
    path.write_bytes(
        f'tokenA,tokenB,tokenAname,tokenBname\r\n"{DOLLAR}","{COIN}","a ""b""",c\r\n'.encode()
    )
    assert to_sorted_tuples(csv_files.read_pairs(spark, str(path))) == [
        (DOLLAR, COIN, 'a "b"', "c")
    ]


def test_search_keeps_duplicates_counts_misses_and_overwrites_index(spark, tmp_path):
    chain = ChainBuilder()
    reversed_pair = (f" {COIN.upper()}", DOLLAR, "", "D")
    unmatched_pair = (GEM, DOLLAR, "G", "D")
    chain.rows["token_pairs"] += [
        reversed_pair,
        unmatched_pair,
        ("0x12", GEM, "?", "G"),
    ]
    chain.rows["pool_registry"] += [
        (V2_FACTORY, GEM, DOLLAR, None, address(0)),
        (V3_FACTORY, GEM, DOLLAR, 500, "  "),
    ]
    chain.rows["factories"] += [chain.rows["factories"][0], (None, None, None, None)]
    warehouse = chain.save(spark, tmp_path)
    stores = Stores(spark, str(tmp_path / "out"))

    assert build_pool_index(warehouse, stores) == SearchReport(
        1, 1, pools_found=8, pools_missed=4
    )
    v2_pool_rows = to_sorted_tuples(
        stores.pool_index.read().filter("dex = 'two'"),
        "token_a",
        "token_a_name",
        "fee",
        "pool_address",
    )
    assert (
        v2_pool_rows
        == [(COIN, None, None, V2_POOL)] * 2 + [(DOLLAR, "DOLLAR", None, V2_POOL)] * 2
    )

    build_pool_index(
        warehouse.with_tables(pool_registry=warehouse.table("pool_registry").limit(0)),
        stores,
    )
    assert stores.pool_index.read().isEmpty()
    (_, factory_reason, _), (_, pair_reason, record) = to_sorted_tuples(
        stores.quarantine.read(), "stage", "reject_reason", "record"
    )
    assert (factory_reason, pair_reason, json.loads(record)["token_a"]) == (
        "no_dex",
        "bad_token_a",
        "0x12",
    )


def test_lookups_cross_join_large_catalog_with_all_pairs(spark):
    rules_df = frame(
        spark,
        "dex STRING, factory_address STRING, fee INT",
        [("d", address(n), None) for n in range(700)],
    )
    pairs_df = frame(spark, "token0 STRING", [(COIN,), (GEM,)])
    expected = [(address(n), token) for n in range(700) for token in (COIN, GEM)]
    assert (
        to_sorted_tuples(
            pools.build_lookups(rules_df, pairs_df), "factory_address", "token0"
        )
        == expected
    )


def test_rejects_abi_with_trailing_content(spark, tmp_path):
    chain = ChainBuilder()
    # The malformed JSON is intentional, synthetic test data.
    chain.rows["factories"] = [
        ("two", address(1), '[{"name":"getPair"}],"x":1', GET_PAIR)
    ]
    assert to_sorted_tuples(
        load_factory_catalog(spark, chain.save(spark, tmp_path).folder), "reject_reason"
    ) == [("bad_abi",)]
