"""Tests for bar aggregation over synthetic stored swaps."""

from __future__ import annotations

import pytest

from swapbars.analytics import prices
from swapbars.operators import bars
from swapbars.plans.calculation import CalculationReport, calculate_bars
from swapbars.plans.stores import BarSpec, Stores
from tests.chains import (
    COIN,
    V2_POOL,
    V3_DEAR_POOL,
    ChainBuilder,
    address,
    at,
    bar_digest,
    sha256,
    tx,
)
from tests.comparing import to_sorted_tuples


def test_bars_order_swaps_by_time_then_insertion_and_keep_invalid_amounts(
    spark, tmp_path, either_strategy
):
    chain = ChainBuilder()
    chain.stored(299, -2, 10)
    chain.stored(10, 1, -3, V3_DEAR_POOL, tx_hash="0x" + tx(2))
    chain.stored(10, "n/a", "7")
    chain.stored(10, 1, -4, tx_hash=tx(2))
    chain.stored(300, None, "1.5")
    chain.stored(900, "-005", 5)
    chain.stored(None, 1, -1)
    chain.stored(5, 1, -1, address(0xEE))
    chain.add_pool(address(0xA8), "three", COIN, address(0xCC))
    chain.stored(5, 1, -1, address(0xA8))
    warehouse = chain.save(spark, tmp_path)

    measures = (
        "n_trades",
        "volume0",
        "volume1",
        "open",
        "close",
        "mean_price",
        "digest",
    )
    filled_df = bars.fill_gaps(
        bars.make_bars(warehouse.stored_trades(), "5min", measures), "5min"
    )
    assert to_sorted_tuples(filled_df, "start_ts", "end_ts", *measures) == [
        (at(0), at(300), 4, 4.0, 24.0, 3.0, 5.0, 4.0, bar_digest(2, 3, 2, 1)),
        (at(300), at(600), 1, 0.0, 0.0, None, None, None, bar_digest(5)),
        (at(600), at(900), 0, 0.0, 0.0, None, None, None, bar_digest()),
        (at(900), at(1200), 1, 5.0, 5.0, 1.0, 1.0, 1.0, bar_digest(6)),
    ]
    report = calculate_bars(warehouse, Stores(spark, str(tmp_path / "out")), BarSpec())
    assert report == CalculationReport(6, 1, 1, 1, bad_amounts=3)


def test_fills_every_bucket_in_long_gap(spark, tmp_path):
    chain = ChainBuilder()
    chain.stored(0, 1, -1)
    chain.stored(10_000, 1, -1)
    filled_df = bars.fill_gaps(
        bars.make_bars(chain.save(spark, tmp_path).stored_trades(), 1, ["n_trades"]), 1
    )
    assert to_sorted_tuples(filled_df, "start_ts", "n_trades") == [
        (at(s), int(s in (0, 10_000))) for s in range(10_001)
    ]


def test_market_bars_average_over_trades_and_hash_dexes_in_name_order(spark, tmp_path):
    chain = ChainBuilder()
    chain.stored(1, None, None, V2_POOL, amount0_in="1", amount1_out="10")
    chain.stored(2, 1, -1)
    chain.stored(3, 1, -1)
    market_bars_df = bars.make_market_bars(
        chain.save(spark, tmp_path).stored_trades(), "5min"
    )
    digest = sha256(sha256(tx(2) + tx(3)) + sha256(tx(1)))
    assert to_sorted_tuples(
        market_bars_df, "n_dexes", "n_trades", "mean_price", "digest"
    ) == [(2, 3, 4.0, digest)]


def test_twap_forward_fills_hours_without_trades(spark, tmp_path):
    chain = ChainBuilder()
    for seconds, price in ((1800, 99), (1800, 10), (2700, 20), (2 * 3600 + 900, 40)):
        chain.stored(seconds, 1, -price)
    twap_df = prices.compute_twap(chain.save(spark, tmp_path).stored_trades(), "1H")
    expected = [(at(0), 1800, 15.0), (at(3600), 3600, 20.0), (at(7200), 3600, 35.0)]
    assert to_sorted_tuples(twap_df, "start_ts", "covered_seconds", "twap") == expected


def test_unknown_measure_error_includes_its_name(spark):
    with pytest.raises(ValueError, match="volum"):
        bars.summarize(spark.range(1), ["id"], ["volum"])
