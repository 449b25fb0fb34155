"""Test token graph jobs on topologies not covered by the sample tables."""

from __future__ import annotations

import random

from swapbars import schemas
from swapbars.analytics import token_graph
from tests.chains import COIN, DOLLAR, GEM, ChainBuilder, address, frame
from tests.comparing import to_sorted_tuples


def test_connected_components_of_long_path_star_and_isolated_token(spark):
    path_tokens = [address(i) for i in range(1, 301)]
    random.Random(1).shuffle(path_tokens)
    star_tokens = [address(i) for i in range(1000, 1100)]
    edges = [
        *zip(path_tokens, path_tokens[1:]),
        *((star_tokens[50], leaf) for leaf in star_tokens if leaf != star_tokens[50]),
        (star_tokens[50], star_tokens[0]),
    ]
    pools = frame(
        spark, "token0 STRING, token1 STRING", [sorted(edge) for edge in edges]
    )
    tokens = frame(
        spark,
        schemas.TOKENS_SCHEMA,
        [(path_tokens[-1], "S", 6, True), (address(5000), "L", 6, False)],
    )
    assert to_sorted_tuples(token_graph.find_token_components(pools, tokens)) == [
        *((token, address(1), 300, 299, True) for token in sorted(path_tokens)),
        *((token, star_tokens[0], 100, 100, False) for token in star_tokens),
        (address(5000), address(5000), 1, 0, False),
    ]


def test_best_conversion_rates_repeat_profitable_cycle_up_to_hop_limit(spark, tmp_path):
    chain, cycle_pool = ChainBuilder(), address(0xB1)
    chain.add_pool(cycle_pool, "three", COIN, GEM)
    for amount_out in (2, 3, 4, 100):
        chain.stored(1, 1, -amount_out)
    for _ in range(3):
        chain.stored(1, 1, -2, cycle_pool)
        chain.stored(1, -5, 1, cycle_pool)
        chain.stored(1, -1000, 1)
    rates = token_graph.best_conversion_rates(
        chain.save(spark, tmp_path).stored_trades()
    )
    assert to_sorted_tuples(rates) == [
        (COIN, 2 * 5 * 3.0, 3.0, 1),
        (GEM, 5 * 2 * 5 * 3.0, None, 2),
    ]


def test_only_stablecoins_are_priced_without_trades(spark, tmp_path):
    warehouse = ChainBuilder().save(spark, tmp_path)
    prices = token_graph.derive_usd_prices(
        warehouse.stored_trades(), warehouse.table("tokens")
    )
    assert to_sorted_tuples(prices) == [(DOLLAR, 0, None, 1.0)]
    assert token_graph.compute_token_pagerank(warehouse.log_swaps()).isEmpty()
