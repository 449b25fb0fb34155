"""Tests that each built-in query with a reference SQL statement returns the same result as that statement."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from swapbars.cli import discover_queries
from swapbars.queries import sql
from tests.comparing import assert_same_table, run_sql, to_table
from tests.conftest import LARGE_INPUT_SETTINGS, get_dataset_path

# Together, these queries cover every code path for skewed groups and large tables.
QUERIES_WITH_LARGE_INPUT_STRATEGY = [
    "append_new_transactions",
    "audit_log_delivery",
    "audit_symbol_clashes",
    "best_conversion_rates",
    "calculate_bars",
    "custom_protocol_bars",
    "cyclic_arbitrage",
    "dollar_volumes",
    "multi_interval_candles",
    "plan_fetch_retries",
    "price_outliers",
    "probe_pools",
    "sandwich_attacks",
    "swap_routes",
    "swap_slippage",
    "verify_bar_digests",
]
CASES = [(name, "ordinary") for name in sql.names()] + [
    (name, "huge") for name in QUERIES_WITH_LARGE_INPUT_STRATEGY
]
# All streaming queries ingest logs the same way, so testing one on the "odd" edge-case dataset is enough.
CASES += [
    (name, "odd")
    for name in sql.names()
    if name == "stream_bars" or not name.startswith("stream_")
]


def get_input_folder(strategy: str) -> str:
    """Return the path of the sample dataset, or of its "odd" variant with nulls, duplicate rows and duplicate keys."""
    return get_dataset_path("odd" if strategy == "odd" else "sf0.01")


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected case. Cases run concurrently in separate sessions, as small jobs leave cores idle."""

    def run_query(name: str, strategy: str):
        session = spark.newSession()
        for key, value in LARGE_INPUT_SETTINGS.items() if strategy == "huge" else ():
            session.conf.set(key, value)
        return to_table(discover_queries()[name](session, get_input_folder(strategy)))

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query_matches_sql"
    ]
    cases = [(params["name"], params["strategy"]) for params in selected_params]
    thread_pool = ThreadPoolExecutor(4)
    yield {case: thread_pool.submit(run_query, *case) for case in cases}
    thread_pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "strategy"), CASES)
def test_query_matches_sql(results, name, strategy):
    if strategy == "odd" and not os.path.isdir(get_input_folder(strategy)):
        pytest.skip("the sample tables have no odd copy")
    expected = run_sql(get_input_folder(strategy), sql.load_statement(name))
    assert expected.num_rows > 0 or strategy == "odd"
    assert_same_table(results[name, strategy].result(), expected)
