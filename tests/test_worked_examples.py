"""Test the built-in queries against small, hand-calculated examples that cover ties and boundary conditions."""

from __future__ import annotations

import math
from datetime import date

import pytest

from swapbars.cli import discover_queries
from swapbars.session import temporary_settings
from tests.chains import (
    COIN,
    DOLLAR,
    GEM,
    TOPICS,
    V2_POOL,
    V3_DEAR_POOL,
    V3_POOL,
    ChainBuilder,
    address,
    at,
    bar_digest,
    payload,
    sha256,
    tx,
)
from tests.comparing import to_sorted_tuples

HOUR, DAY = 3600, 86_400
MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)
THURSDAY = date(2026, 3, 5)
COIN_GEM = address(0xB1)
GEM_DOLLAR = address(0xB2)


@pytest.fixture
def chain() -> ChainBuilder:
    chain = ChainBuilder()
    chain.add_pool(COIN_GEM, "three", COIN, GEM, 500)
    chain.add_pool(GEM_DOLLAR, "three", GEM, DOLLAR)
    return chain


@pytest.fixture
def expect(spark, chain, tmp_path):
    """Return a helper that runs a query on the chain and compares selected columns with sorted expected rows."""

    def assert_query_result(query: str, columns: str, expected: list[tuple]) -> None:
        result_df = discover_queries()[query](
            spark, chain.save(spark, tmp_path / query).folder
        )
        approx_rows = [
            tuple(pytest.approx(val) if isinstance(val, float) else val for val in row)
            for row in expected
        ]
        assert to_sorted_tuples(result_df, *columns.split()) == approx_rows

    return assert_query_result


def set_block_times(chain: ChainBuilder, *seconds: int) -> None:
    chain.rows["chain_blocks"] = list(enumerate(map(at, seconds)))


def add_stored_v2_swap(chain: ChainBuilder, seconds: int, price: int, **fields) -> None:
    chain.stored(
        seconds, None, None, V2_POOL, amount0_in="1", amount1_out=str(price), **fields
    )


def test_saved_bar_upsert_keep_first_and_merge_strategies(chain, expect):
    chain.rows["bar_batches"] = [
        (1, 5, "two", "revised", at(0), at(300), "A", "B", None, None, 7.0, 3.5),
        (2, 1, "two", "first", at(0), at(300), "A", "B", 1.0, 2.0, None, None),
        (3, 1, "Zed", "early", at(0), at(300), "A", "B", 8.0, 8.0, None, None),
        (4, 1, "Zed", "late", at(0), at(300), "A", "B", 10.0, None, None, None),
        (5, 6, "two", "empty", at(300), at(600), "A", "B", None, None, None, None),
        (6, 2, "Zed", "empty", at(600), at(900), "A", "B", 0.0, 0.0, None, None),
        (7, 2, "two", "empty", at(0), at(60), "A", None, 0.0, 0.0, None, None),
        (8, 7, "two", "empty", at(0), at(60), "A", None, 0.0, 0.0, None, None),
    ]
    expect(
        "upsert_bars_newest",
        "row_id volume1",
        [(1, 7.0), (4, None), (5, None), (6, 0.0), (8, 0.0)],
    )
    first_digest_rows = [
        (1, False),
        (2, True),
        (3, True),
        (4, False),
        (6, False),
        (7, False),
    ]
    expect("save_bars_first_digest", "row_id stale", first_digest_rows)
    empty_bars = [(at(start), 1, 0.0, 0.0, sha256("empty")) for start in (300, 600)]
    merged_bars = [(at(0), 2, 10.0, 7.0, sha256("late" + "revised")), *empty_bars]
    expect("merge_bar_batches", "start_ts n_bars volume0 volume1 digest", merged_bars)


def test_swap_history_skips_existing_tx_hashes_per_pool(chain, expect):
    chain.stored(-1, 1, "n/a", tx_hash="0x" + tx(7))
    chain.stored(0, 10, -10, tx_hash=tx(8))
    for transaction, pool in (
        (7, V3_POOL),
        (7, V3_DEAR_POOL),
        (9, V3_POOL),
        (9, V3_POOL),
    ):
        chain.swap(1, 100, -100, pool, transaction=transaction)
    expected = [(date(2026, 3, 1), 1, 0, 0.0), (MONDAY, 1, 3, 310.0)]
    expect("extend_swap_history", "trade_date n_old n_new volume1", expected)


def test_buckets_are_anchored_to_first_day_midnight_per_series(chain, expect):
    for seconds in (419, 420, DAY):
        chain.stored(seconds, 1, -1)
    chain.stored(DAY, 1, -1, COIN_GEM)
    starts = (0, 420, 205 * 420, DAY)
    expect(
        "day_anchored_bars",
        "start_ts digest",
        [(at(start), bar_digest(n)) for n, start in enumerate(starts, 1)],
    )


def test_forward_fills_close_for_hours_without_priced_trades(chain, expect):
    for seconds, amount0, amount1 in (
        (-1, 1, -5),
        (-1, 1, -3),
        (0, 0, -9),
        (2 * HOUR, 1, -4),
        (3 * HOUR, 1, 0),
    ):
        chain.stored(seconds, amount0, amount1)
    expected = [
        (-1, 5.0, 3.0, 8.0, 0),
        (0, 3.0, 3.0, 0.0, 1),
        (1, 3.0, 3.0, 0.0, 2),
        (2, 4.0, 4.0, 4.0, 0),
    ]
    expect(
        "filled_candles",
        "start_ts high close volume1 hours_idle",
        [(at(n * HOUR), *rest) for n, *rest in expected],
    )


def test_stablecoin_token0_is_quote_token_unless_both_are_stablecoins(chain, expect):
    cent = address(0x1)
    chain.rows["tokens"].append((cent, "CENT", 0, True))
    for pool, token1 in ((address(0xC1), COIN), (address(0xC2), DOLLAR)):
        chain.add_pool(pool, "three", cent, token1)
        chain.stored(0, 2, -1, pool)
        chain.stored(1, 8, -1, pool)
    chain.stored(0, 0, -1, COIN_GEM)
    expected = [
        (cent, DOLLAR, 0.3125, True),
        (COIN, cent, 5.0, True),
        (COIN, GEM, None, False),
    ]
    expect(
        "stable_quoted_bars", "base_token quote_token mean_price in_dollars", expected
    )


def test_quotes_expire_after_one_hour_and_timestamp_ties_use_last_quote(chain, expect):
    chain.stored(0, 10, -1, COIN_GEM)
    chain.stored(0, 1, -2)
    chain.stored(0, 1, -3)
    for seconds in (-1, HOUR, HOUR + 1):
        chain.stored(seconds, 10, -1, COIN_GEM)
    quoted = ("rate0", 30.0, at(0))
    unquoted = ("none", None, None)
    rows = [
        quoted,
        ("stable1", 2.0, None),
        ("stable1", 3.0, None),
        unquoted,
        quoted,
        unquoted,
    ]
    expect(
        "dollar_volumes",
        "row_id valued_by dollar_volume quote_ts",
        [(n, *row) for n, row in enumerate(rows, 1)],
    )


def test_outliers_require_over_ten_percent_deviation_and_five_prices_per_hour(
    chain, expect
):
    for price in (89, 90, 99, 101, 110, 111):
        chain.stored(HOUR - 1, 1, -price)
    for price in (1, 1, 1, 500):
        chain.stored(HOUR, 1, -price)
    expect(
        "price_outliers",
        "row_id median_price price_ratio n_prices",
        [(1, 100.0, 0.89, 6), (6, 100.0, 1.11, 6)],
    )


def test_pool_ranks_break_ties_by_address_and_look_back_one_day_only(chain, expect):
    pools = [address(0x100 + n) for n in range(11)]
    for pool in pools:
        chain.add_pool(pool, "three", COIN, DOLLAR)
        chain.stored(DAY - 1, 1, -1, pool)
    for seconds in (DAY, 3 * DAY):
        chain.stored(seconds, 1, -1, pools[10])
    expected = [(MONDAY, n + 1, pools[n], None) for n in range(10)]
    expected += [(TUESDAY, 1, pools[10], 11), (THURSDAY, 1, pools[10], None)]
    expect(
        "top_pools_daily", "trade_date pool_rank pool_address previous_rank", expected
    )


def test_fees_are_computed_from_input_amounts(chain, expect):
    chain.stored(0, 2000, -1000)
    chain.stored(0, -1, 2000)
    chain.stored(0, 1000, -1000, V3_DEAR_POOL)
    chain.stored(0, 5, 0, GEM_DOLLAR)
    expected = [
        (V3_POOL, 1.0, 1.0, 0.75),
        (V3_DEAR_POOL, 3.0, 0.0, 0.25),
        (GEM_DOLLAR, None, None, None),
    ]
    expect("fee_tier_volumes", "pool_address fees0 fees1 volume_share", expected)


def test_slippage_uses_previous_trade_even_when_its_side_is_null(chain, expect):
    for amount0, amount1, sqrt_px, tick in (
        (1, -1, 2, 10),
        (-1, 5, 1, 7),
        (0, 0, 3, -2),
        (1, -6, 0, 0),
        (-1, 1, 1, 0),
    ):
        chain.log(
            V3_POOL,
            TOPICS["v3"],
            payload(amount0, amount1, sqrt_px * 2**96, 1, tick),
            block=1,
        )
    expected = [
        (2, "buy", 4.0, 1.25, -3),
        (4, "sell", 9.0, 1.5, 2),
        (5, "buy", 0.0, None, 0),
    ]
    expect("swap_slippage", "log_index side spot_before cost_ratio tick_move", expected)


def test_wash_trading_requires_two_trades_per_side_and_volumes_within_two_percent(
    chain, expect
):
    for trader, amounts in (
        (1, (-25, -26, 24, 25)),
        (2, (-26, -26, 24, 24)),
        (3, (-100, 50, 50)),
    ):
        for amount0 in amounts:
            chain.swap(1, amount0, -amount0, trader=trader)
    expect(
        "wash_trading",
        "trader bought0 sold0 volume_share",
        [(address(1), 51.0, 49.0, 0.25)],
    )


def test_sessions_span_30_minute_gaps_and_midnight_and_retention_allows_inactive_days(
    chain, expect
):
    set_block_times(chain, DAY - 1, DAY + 1799, DAY + 3600, 2 * DAY)
    for block, trader in ((0, 1), (0, 1), (1, 1), (2, 1), (0, 2), (3, 2), (9, 3)):
        chain.swap(block, 1, -1, trader=trader, transaction=block)
    sessions = [
        (address(1), 1, 3, 2),
        (address(1), 2, 1, 1),
        (address(2), 1, 1, 1),
        (address(2), 2, 1, 1),
    ]
    expect("trader_sessions", "trader session_no n_swaps n_transactions", sessions)
    cohort = [(MONDAY, 0, 1.0), (MONDAY, 1, 0.5), (MONDAY, 2, 0.5)]
    expect("trader_retention", "cohort_date days_later retention", cohort)


def test_streaming_alert_thresholds_and_sliding_window_boundaries(chain, expect):
    set_block_times(chain, 299, 300, 900)
    for block, prices in enumerate(((100, 101, 105), (100, 200), (100, 106, 103))):
        for price in prices:
            chain.swap(block, 1, -price, seen_at=at(price % 7 * HOUR))
    chain.swap(1, 0, -85)
    expect("stream_price_alerts", "start_ts n_trades swing", [(at(900), 3, 1.06)])
    windows = [
        (at(-2700), 6, 691.0, 606 / 5),
        *((at(start), 9, 1000.0, 915 / 8) for start in (-1800, -900, 0)),
    ]
    expect(
        "stream_sliding_volumes",
        "start_ts n_trades volume1 vwap",
        [*windows, (at(900), 3, 309.0, 103.0)],
    )


def test_moving_average_window_is_limited_to_twenty_bars(chain, expect):
    for bar in range(21):
        chain.stored(bar * 600, 1, -1 if bar else -21)
    expected = [
        (at((n - 1) * 600), n, 1 + 20 / n, 1 + 20 / n - 40 * math.sqrt(n - 1) / n)
        for n in range(1, 21)
    ]
    expect(
        "moving_average_bands",
        "start_ts n_bars average lower_band",
        [*expected, (at(12_000), 20, 1.0, 1.0)],
    )


@pytest.mark.parametrize("rows_per_batch", [1, 3, 100])
def test_ema_state_persists_across_arrow_batches_and_resets_per_series(
    spark, chain, expect, rows_per_batch
):
    for pool in (V3_POOL, GEM_DOLLAR):
        chain.stored(0, 1, -351, pool)
        chain.stored(5 * HOUR, 1, -702, pool)
    expected = [(351.0, 351.0, 1.0)] * 2 + [(405.0, 377.0, 0.8 + 0.2 * 405 / 377)] * 2
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch}
    ):
        expect("ema_trend_signals", "ema_fast ema_slow trend_signal", expected)


def test_volatility_is_intraday_and_drawdown_uses_running_peak(chain, expect):
    for seconds, price in ((0, 4), (300, 2), (DAY - 1, 16), (DAY, 1)):
        chain.stored(seconds, 1, -price)
    expect(
        "daily_volatility_drawdown",
        "trade_date volatility trough_ratio",
        [(MONDAY, math.log(2) * 10**0.5, 0.5)],
    )


def test_rolling_ticker_drops_large_trade_after_24_hours(chain, expect):
    for seconds, amount0, amount1 in (
        (0, 10**30, -(10**30)),
        (DAY - 1, 1, -2),
        (DAY, 1, -3),
        (3 * DAY, 1, 0),
    ):
        chain.stored(seconds, amount0, amount1)
    expected = [(1, 1e30, 1.0), (24, 1e30, 2.0), (25, 2.0, 1.5), (73, 1.0, None)]
    expect(
        "rolling_day_ticker",
        "as_of_ts volume0 change_ratio",
        [(at(n * HOUR), *rest) for n, *rest in expected],
    )


def test_spreads_and_market_shares_of_two_dexes(chain, expect):
    for seconds, price in ((0, 9), (299, 2), (300, 3), (600, 1)):
        chain.stored(seconds, 1, -price)
    add_stored_v2_swap(chain, 0, 2, tx_hash="0x" + tx(1))
    add_stored_v2_swap(chain, 599, 2)
    chain.stored(DAY, 1, -1, COIN_GEM)
    spreads = [(at(0), "three", "three", 1.0), (at(300), "two", "three", 1.5)]
    expect("cross_dex_spreads", "start_ts low_dex high_dex spread_ratio", spreads)
    shares = [
        (None, None, 6, 1.0),
        (None, "three", 5, 15 / 19),
        (None, "two", 2, 4 / 19),
        (MONDAY, None, 5, 1.0),
    ]
    shares += [(MONDAY, "three", 4, 15 / 19), (MONDAY, "two", 2, 4 / 19)]
    shares += [(TUESDAY, None, 1, None), (TUESDAY, "three", 1, None)]
    expect("dex_market_share", "trade_date dex n_transactions volume_share", shares)


def test_correlation_benchmark_breaks_activity_ties_by_lowest_addresses(chain, expect):
    for hour, price in enumerate((1, 2, 1, 4, 2, 1)):
        chain.stored(hour * HOUR, 1, -price, COIN_GEM)
        chain.stored(hour * HOUR, price**2, -1)
        chain.stored(hour * HOUR, 1, -1, GEM_DOLLAR)
    expected = [
        (COIN, GEM, 5, 1.0, 1.0),
        (COIN, DOLLAR, 5, -1.0, -2.0),
        (GEM, DOLLAR, 5, None, None),
    ]
    expect("return_correlations", "token0 token1 n_hours correlation beta", expected)


def test_tied_trades_rank_in_chain_order_and_volume_counts_for_both_tokens(
    chain, expect
):
    chain.swap(2, 1, -50)
    chain.swap(1, -2, 50, trader=2)
    chain.swap(3, 0, 60, topics=[TOPICS["v3"]])
    chain.swap(3, 4, -900, COIN_GEM)
    expect(
        "largest_trades",
        "trade_rank log_index side",
        [(1, 3, None), (2, 2, "buy"), (3, 1, "sell")],
    )
    expected = [
        (COIN, 4, 2, 7.0, 2.0, 5.0),
        (GEM, 1, 1, 900.0, 900.0, 0.0),
        (DOLLAR, 3, 2, 160.0, 50.0, 50.0),
    ]
    expect(
        "token_daily_volumes", "token n_trades n_traders volume bought sold", expected
    )


def test_classifies_routes_and_computes_exact_gain_of_multi_pool_cycles(chain, expect):
    routes = {
        1: [(COIN_GEM, 10, -5), (GEM_DOLLAR, 5, -7), (V3_POOL, -(10**40), 7)],
        2: [(V3_POOL, 9, -7), (V3_DEAR_POOL, -8, 7)],
        3: [(V3_POOL, 1, -1), (V3_POOL, -2, 1)],
        4: [(COIN_GEM, 1, -1), (V3_POOL, 0, 0), (GEM_DOLLAR, 1, -1)],
        5: [(V3_POOL, 1, -1), (V3_DEAR_POOL, 1, -1)],
        6: [(GEM_DOLLAR, 1, -1), (COIN_GEM, 1, -1)],
        7: [(V3_POOL, 1, -1)],
    }
    for transaction, hops in routes.items():
        for pool, amount0, amount1 in hops:
            chain.swap(transaction, amount0, amount1, pool, transaction=transaction)
    kinds = ("cycle", "cycle", "cycle", "chain", "split", "mixed")
    expect(
        "swap_routes",
        "tx_hash kind",
        [(tx(n), kind) for n, kind in enumerate(kinds, 1)],
    )
    expect(
        "cyclic_arbitrage",
        "token n_cycles n_gaining longest total_gain",
        [(COIN, 2, 1, 3, str(10**40 - 11))],
    )


def test_verifies_saved_bars_independently_for_any_interval(chain, expect):
    unknown_token, pool = address(0xE), address(0xE1)
    chain.add_pool(pool, "three", COIN, unknown_token)
    for seconds in (100, 519, 520):
        chain.stored(seconds, 1, -2)
    chain.stored(100, 1, -2, pool)
    chain.rows["archive_swaps"] = chain.rows["stored_swaps"]
    bars = [
        (DOLLAR, 100, 520, bar_digest(1, 2), 2 + 1e-9, 4.0),
        (DOLLAR, 100, 520, bar_digest(2, 1), 2.0, 4.0),
        (DOLLAR, 0, DAY, bar_digest(1, 2, 3), 3.0, math.nan),
        (DOLLAR, 600, 900, bar_digest(), 0.0, 0.0),
        (DOLLAR, 600, 900, None, None, 0.0),
        (unknown_token, 0, 300, bar_digest(4), 1.0, None),
        (unknown_token, 0, 300, bar_digest(4), 1 + 1e-8, 2.0),
    ]
    chain.rows["archive_bars"] = [
        (n, "three", COIN, token1, at(start), at(end), *values)
        for n, (token1, start, end, *values) in enumerate(bars)
    ]
    rows = [
        (1, 2, 4.0, False, True),
        (2, 3, 6.0, True, False),
        (4, 0, 0.0, False, False),
        (6, 1, None, True, False),
    ]
    expect("verify_bar_digests", "bar_id n_swaps volume1 digest_ok volumes_ok", rows)


def test_volume_profile_rounds_to_nearest_level_and_computes_daily_share(chain, expect):
    # The rounding boundary between levels 0 and 1 is a price of 1.01**0.5, about 1.004988.
    for seconds, amount0, amount1 in (
        (0, 10_000, 10_049),
        (1, 10_000, 10_050),
        (2, 2, 1),
        (3, 0, 5),
        (DAY, 1, 1),
    ):
        chain.stored(seconds, amount0, -amount1)
    add_stored_v2_swap(chain, DAY - 1, 1)
    levels = [(-70, 1, 1), (0, 2, 10_050), (1, 1, 10_050)]
    expected = [
        (MONDAY, level, 1.01**level, n_trades, volume / 20_101)
        for level, n_trades, volume in levels
    ]
    columns = "trade_date price_level level_price n_trades volume_share"
    expect("volume_profile", columns, [*expected, (TUESDAY, 0, 1.0, 1, 1.0)])


def test_pool_state_uses_last_swap_in_chain_order(chain, expect):
    set_block_times(chain, 0, HOUR - 1, HOUR)
    chain.rows["tokens"][0] = (COIN, "COIN", 2, False)
    chain.log(
        V3_POOL, TOPICS["v3"], payload(0, 0, 2**159, 2**128 - 1, -5), 1, log_index=9
    )
    for block, tick in ((1, 7), (0, -8), (2, 1)):
        chain.swap(block, 1, -1, tick=tick)
    chain.log(V2_POOL, TOPICS["v2"], payload(1, 0, 0, 1), 0)
    expected = [
        (at(0), 3, -8, 7, -5, str(2**128 - 1), 2.0**126 * 100),
        (at(HOUR), 1, 1, 1, 1, "1000", 100.0),
    ]
    expect(
        "pool_state_bars",
        "start_ts n_trades low_tick high_tick close_tick close_liquidity spot_price",
        expected,
    )


def test_vwap_excludes_unpriced_trades_and_order_flow_excludes_null_sides(
    chain, expect
):
    for seconds, amount0, amount1 in (
        (0, -1, 10),
        (1, 3, -6),
        (2, 4, 4),
        (899, 0, 50),
        (900, 5, 0),
    ):
        chain.stored(seconds, amount0, amount1)
    expected = [(at(0), 4, 20 / 8, 1, 1, 1.0, 3.0), (at(900), 1, None, 0, 0, 0.0, 0.0)]
    expect(
        "vwap_flow_bars",
        "start_ts n_trades vwap n_buys n_sells buy_volume0 sell_volume0",
        expected,
    )


def test_candles_hash_trades_per_interval_and_preserve_order_on_timestamp_ties(
    chain, expect
):
    for seconds, price in ((59, 5), (59, 2), (0, 3), (60, 0), (HOUR, 9)):
        chain.stored(seconds, 1, -price)
    last_candle = (at(HOUR), 1, 9.0, 9.0, 9.0, 9.0, bar_digest(5))
    expected = [
        (60, at(0), 3, 3.0, 5.0, 2.0, 2.0, bar_digest(3, 1, 2)),
        (60, at(60), 1, None, None, None, None, bar_digest(4)),
        (60, *last_candle),
        (HOUR, at(0), 4, 3.0, 5.0, 2.0, 2.0, bar_digest(3, 1, 2, 4)),
        (HOUR, *last_candle),
        (DAY, at(0), 5, 3.0, 9.0, 2.0, 9.0, bar_digest(3, 1, 2, 4, 5)),
    ]
    expect(
        "multi_interval_candles",
        "interval_seconds start_ts n_trades open high low close digest",
        expected,
    )


def test_heavy_hitters_include_exactly_half_a_percent_and_ignore_duplicate_logs(
    chain, expect
):
    for trader in (*[1] * 5, *range(10, 1002)):
        chain.swap(1, 1, -1, trader=trader)
    chain.rows["chain_logs"] += [chain.swap(1, 1, -1, trader=2) for _ in range(3)]
    chain.swap(1, 1, -1, topics=[TOPICS["v3"]])
    expect(
        "approx_heavy_traders",
        "dex trader dex_swaps approx_swaps",
        [("three", address(1), 1000, 5)],
    )


def test_untracked_pool_counts_are_deduplicated_and_include_undecodable_logs(
    chain, expect
):
    unknown_pool = address(0xCC)
    chain.swap(1, 1, -1)
    chain.rows["chain_logs"].append(chain.swap(7, 1, -1, COIN_GEM, transaction=9))
    chain.log(COIN_GEM.replace("b", "B"), TOPICS["v2"], None, 3, transaction=9)
    chain.swap(None, 1, -1, unknown_pool)
    chain.log(unknown_pool, TOPICS["indexed"], "0x", 5)
    expected = [
        (COIN_GEM, "three", 500, 2, 1, 3, 7),
        (unknown_pool, None, None, 1, 1, None, None),
    ]
    expect(
        "find_untracked_pools",
        "address dex fee n_logs n_transactions first_block last_block",
        expected,
    )


def test_amount_audit_flags_39_digits_as_wide_and_79_as_invalid(chain, expect):
    for amount in (
        "9" * 38,
        "0" * 77 + "1",
        f"-{10**38}",
        "9" * 78,
        "1" * 79,
        " 1",
        "1.0",
        "+1",
        "1\n",
        "",
        None,
    ):
        chain.stored(0, amount, 1)
    chain.stored(0, "n/a", "n/a", address(0xCC))
    expected = [(V3_POOL, "amount0", 11, 2, 5, 2, 3)]
    expect(
        "audit_stored_amounts",
        "pool_address column_name n_cells n_missing n_bad n_wide first_row_id",
        expected,
    )


def test_symbol_collisions_ignore_ascii_case_and_spaces_and_break_ties_by_lowest_address(
    chain, expect
):
    symbols = {address(1): "USD", COIN: "usd", DOLLAR: " Usd ", GEM: "\tUSD"}
    symbols |= {
        address(n): symbol
        for n, symbol in enumerate(("é", "É", " ", "", None, None), 2)
    }
    chain.rows["tokens"] = [
        (token, symbol, 0, False) for token, symbol in symbols.items()
    ]
    expected = [
        (address(1), "USD", 3, 0, False),
        (COIN, "USD", 3, 4, True),
        (DOLLAR, "USD", 3, 4, False),
    ]
    expect(
        "audit_symbol_clashes", "address symbol_key n_tokens n_pools is_main", expected
    )


def test_ten_minute_delay_is_not_late_and_p99_rounds_up(chain, expect):
    set_block_times(chain, 0, HOUR)
    logs = [chain.swap(0, 1, -1, seen_at=at(delay)) for delay in range(502, 603)]
    chain.rows["chain_logs"] += logs[-1:] * 5
    for block in (1, 2, None):
        chain.swap(block, 1, -1, seen_at=at(HOUR - 4))
    expected = [(at(0), 101, 5, 2, 601, 602), (at(HOUR), 1, 0, 0, -4, -4)]
    expect(
        "audit_log_delivery",
        "start_ts n_logs n_redelivered n_late p99_delay max_delay",
        expected,
    )


def test_scan_bars_reads_both_schemas_with_nulls_for_missing_columns(chain, expect):
    for seconds, amount0, amount1 in ((DAY - 1, 1, 6), (0, 4, 8)):
        chain.stored(seconds, amount0, -amount1)
    bar = (bar_digest(2, 1), at(0), at(DAY), "COIN", "DOLLAR")
    columns = "digest start_ts end_ts symbol0 symbol1 volume0 volume1 mean_price"
    expect("scan_bars", columns, [(*bar, None, 14.0, 4.0), (*bar, 5.0, 14.0, None)])


def test_pagerank_counts_parallel_edges_and_redistributes_from_dangling_nodes(
    chain, expect
):
    for pool, amount1 in (
        (V3_POOL, -1),
        (V3_DEAR_POOL, -1),
        (COIN_GEM, -1),
        (GEM_DOLLAR, 1),
    ):
        chain.swap(1, 1, amount1, pool)
    # COIN has no incoming edges, so it gets only the base score: c = 0.05 + 0.85 * (1 - c) / 3.
    base = 1 / 3.85
    expected = [
        (COIN, 0, 3, base),
        (GEM, 1, 0, base * (1 + 0.85 / 3)),
        (DOLLAR, 2, 0, base * (1 + 1.7 / 3)),
    ]
    expect("token_flow_rank", "token n_in n_out score", expected)


def test_reversed_and_padded_requests_normalize_to_same_pair(chain, expect):
    pairs = [
        (COIN, DOLLAR),
        (f" {DOLLAR.replace('d', 'D')} ", COIN),
        (GEM, GEM),
        ("0x1", None),
        (COIN, f"\t{DOLLAR}"),
    ]
    chain.rows["token_pairs"] = [(*pair, str(n), None) for n, pair in enumerate(pairs)]
    expected = [
        ("0", 2, None),
        ("1", 2, None),
        ("2", 1, None),
        ("3", None, "bad_token_a"),
        ("4", None, "bad_token_b"),
    ]
    expect("load_token_pairs", "token_a_name n_requests reject_reason", expected)


def test_late_data_repair_keeps_replaces_or_inserts_bars(chain, expect):
    for block, delay in ((0, 600), (26, 0), (25, 601), (50, 601)):
        chain.swap(block, 1, -1, seen_at=at(12 * block + delay))
    cases = [
        (0, 0, (1,), "kept"),
        (300, 1, (3, 2), "replaced"),
        (600, 1, (4,), "inserted"),
    ]
    expected = [
        (at(start), n_late, bar_digest(*tx_ids), outcome)
        for start, n_late, tx_ids, outcome in cases
    ]
    expect("repair_late_bars", "start_ts n_late digest outcome", expected)


def test_trades_are_recovered_exactly_once_for_any_late_metadata(chain, expect):
    cutoff_seconds = 2 * DAY + 12 * HOUR + 15
    highest_fee_pool = address(0xB3)
    set_block_times(chain, cutoff_seconds, cutoff_seconds + 1, cutoff_seconds + 300)
    chain.add_pool(highest_fee_pool, "three", COIN, DOLLAR, 10_000)
    chain.rows["tokens"][1] = (GEM, "GEM", 9, False)
    for block, pool in (
        (0, V3_POOL),
        (1, V3_POOL),
        (0, highest_fee_pool),
        (0, COIN_GEM),
        (1, COIN_GEM),
        (2, V3_POOL),
    ):
        chain.swap(block, 1, -1, pool)
    expected = [
        (GEM, 2, 2, bar_digest(4, 5)),
        (DOLLAR, 1, 1, bar_digest(6)),
        (DOLLAR, 3, 2, bar_digest(1, 3, 2)),
    ]
    expect("catch_up_late_metadata", "token1 n_trades n_recovered digest", expected)
