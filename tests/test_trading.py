"""Test trader analytics against brute-force references on sample tables and dense synthetic blocks."""

from __future__ import annotations

import random
from collections import defaultdict, deque
from fractions import Fraction

import pytest

from swapbars.cli import discover_queries
from swapbars.queries import market, sql, trading
from tests.chains import COIN, DOLLAR, GEM, V3_DEAR_POOL, V3_POOL, ChainBuilder, address
from tests.comparing import (
    assert_same_table,
    to_dicts,
    load_reference_rows,
    run_sql,
    to_sorted_tuples,
)


def reference_fifo(trades: list[dict]) -> dict[tuple, list[Fraction]]:
    """Compute reference FIFO results using a queue of lots and exact fractions."""
    trades_by_account = defaultdict(list)
    for trade in trades:
        trades_by_account[trade["trader"], trade["token0"], trade["token1"]].append(
            trade
        )
    results = {}
    for account, account_trades in trades_by_account.items():
        lots, matched, unmatched, cost, proceeds = deque(), 0, 0, 0, 0
        for trade in account_trades:
            quantity, value = (
                Fraction(abs(int(trade[f"net{i}"])), 10 ** trade[f"decimals{i}"])
                for i in "01"
            )
            unit_price = value / quantity
            if trade["side"] == "buy":
                lots.append((quantity, unit_price))
                continue
            while quantity and lots:
                lot_size, unit_cost = lots.popleft()
                sold_quantity = min(lot_size, quantity)
                if lot_size > sold_quantity:
                    lots.appendleft((lot_size - sold_quantity, unit_cost))
                quantity = quantity - sold_quantity
                matched = matched + sold_quantity
                cost = cost + sold_quantity * unit_cost
                proceeds = proceeds + sold_quantity * unit_price
            unmatched += quantity
        if matched or unmatched:
            results[account] = [
                matched,
                unmatched,
                sum(lot_size for lot_size, _ in lots),
                cost,
                proceeds,
            ]
    return results


def assert_fifo_matches(spark, folder: str) -> None:
    trades = load_reference_rows(folder, "buys_and_sells")
    expected = reference_fifo(sorted(trades, key=lambda trade: trade["seq"]))
    actual = to_sorted_tuples(trading.trader_fifo_profit(spark, folder))
    assert [row[:3] for row in actual] == sorted(expected)
    for row in actual:
        assert list(row[3:]) == pytest.approx(
            [float(value) for value in expected[row[:3]]], rel=1e-9, abs=0
        ), row


def test_fifo_profit_matches_reference_on_sample_tables(spark, sample_tables):
    assert_fifo_matches(spark, sample_tables)


def test_fifo_profit_preserves_precision_with_mixed_magnitudes(
    spark, tmp_path, either_strategy
):
    rng, chain = random.Random(4), ChainBuilder()
    for block in range(400):
        quantity = rng.choice([1, 3, 10**26, 10**26 - 1, 10**60, 10**60 + 1])
        sign = rng.choice([1, -1])
        chain.swap(
            block,
            sign * quantity,
            -sign * rng.randint(1, 10**30),
            trader=rng.choice([1, rng.randrange(40)]),
        )
    assert_fifo_matches(spark, chain.save(spark, tmp_path).folder)


@pytest.fixture(scope="module")
def dense_blocks(spark, tmp_path_factory) -> str:
    """Build a dataset with few traders, pools and amounts, interleaved transactions, and gaps at the session timeout."""
    rng, chain = random.Random(6), ChainBuilder()
    pools = [V3_POOL, V3_DEAR_POOL, address(0xB1), address(0xB2)]
    chain.add_pool(pools[2], "three", COIN, GEM)
    chain.add_pool(pools[3], "three", GEM, DOLLAR)
    for _ in range(900):
        block = rng.choice([0, 150, 301, 451, 900])
        sign = rng.choice([1, 1, -1, -1, 0])
        amounts = (rng.choice([5, 10**40, 10**40 + 1]) for _ in range(2))
        transaction = block * 100 + rng.choice([rng.randrange(4), rng.randrange(60)])
        options = {"transaction": transaction, "trader": rng.randrange(6)}
        if rng.random() < 0.05:
            options["topics"] = [chain.rows["protocols"][1][2]]
        chain.swap(
            block,
            sign * next(amounts),
            -sign * next(amounts),
            rng.choice(pools),
            **options,
        )
    return chain.save(spark, tmp_path_factory.mktemp("dense")).folder


@pytest.mark.parametrize(
    "name",
    [
        "sandwich_attacks",
        "swap_routes",
        "cyclic_arbitrage",
        "trader_sessions",
        "largest_trades",
        "pool_running_flows",
    ],
)
def test_queries_match_reference_sql_on_dense_blocks(spark, dense_blocks, name):
    expected = run_sql(dense_blocks, sql.load_statement(name))
    assert expected.num_rows > 2
    assert_same_table(discover_queries()[name](spark, dense_blocks), expected)


def test_price_impact_matches_exact_least_squares_fit(spark, sample_tables):
    observations = defaultdict(list)
    for row in load_reference_rows(sample_tables, "tick_moves"):
        x = Fraction(int(row["raw"]), 10 ** row["decimals1"])
        observations[row["pool_address"]].append((x, Fraction(row["y"])))
    fits_by_pool = {
        row["pool_address"]: row
        for row in to_dicts(market.fit_price_impact(spark, sample_tables))
    }
    assert set(fits_by_pool) == {
        pool
        for pool, points in observations.items()
        if len(points) >= 5 and len(dict(points)) >= 2
    }
    for pool, fit in fits_by_pool.items():
        points = observations[pool]
        mean_x, mean_y = (sum(values) / len(points) for values in zip(*points))
        sxx = sum((x - mean_x) ** 2 for x, _ in points)
        syy = sum((y - mean_y) ** 2 for _, y in points)
        sxy = sum((x - mean_x) * (y - mean_y) for x, y in points)
        assert fit["n_observations"] == len(points)
        assert fit["slope"] == pytest.approx(float(sxy / sxx), rel=1e-9, abs=0)
        assert fit["intercept"] == pytest.approx(
            float(mean_y - sxy / sxx * mean_x), rel=1e-9, abs=1e-9
        )
        assert fit["r_squared"] == (
            pytest.approx(float(sxy * sxy / sxx / syy), abs=1e-9) if syy else None
        )


def test_approx_distinct_traders_is_within_tolerance(spark, sample_tables):
    expected = load_reference_rows(sample_tables, "distinct_traders")
    estimates = {
        row[:4]: row[4:]
        for row in to_sorted_tuples(
            trading.approx_distinct_traders(spark, sample_tables)
        )
    }
    assert len(estimates) == len(expected)
    for *key, n_swaps, n_traders in (row.values() for row in expected):
        assert estimates[tuple(key)] == (n_swaps, pytest.approx(n_traders, rel=0.03))


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, sample_tables
):
    expected = load_reference_rows(sample_tables, "trade_sizes")
    estimates = {
        row[:3]: row[3:]
        for row in to_sorted_tuples(
            market.approx_trade_size_quantiles(spark, sample_tables)
        )
    }
    assert len(estimates) == len(expected)
    for *series_key, sizes in (row.values() for row in expected):
        count, *quantiles = estimates[tuple(series_key)]
        assert count == len(sizes)
        for per_mille, estimate in zip((500, 900, 990), quantiles):
            min_rank = (per_mille - 5) * count // 1000
            max_rank = -(-(per_mille + 5) * count // 1000)
            assert (
                pytest.approx(estimate, rel=1e-9, abs=0)
                in sizes[max(min_rank - 1, 0) : max_rank]
            )
