"""Build JSON-RPC requests as rows with an ``rpc_method`` and JSON-encoded ``params``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from swapbars.functions import addresses, columns, payloads

# ABI function selectors: the first four bytes of the Keccak-256 hash of each function signature.
SELECTORS = {
    "getPair": "0xe6a43905",
    "getPool": "0x1698ee82",
    "symbol": "0x95d89b41",
    "decimals": "0x313ce567",
}


def build_log_requests(ranges: DataFrame, blocks_per_request: int) -> DataFrame:
    """Split ``address, swap_topic, from_block, to_block`` rows into log requests covering each block exactly once."""
    chunks = ranges.selectExpr(
        "*", f"explode(sequence(from_block, to_block, {blocks_per_request})) AS start"
    )
    end_sql = f"least(start + {blocks_per_request - 1}, to_block) AS to_block"
    return _build_get_logs_requests(
        chunks.selectExpr("address", "swap_topic", "start AS from_block", end_sql)
    )


def split_log_requests(oversized_requests: DataFrame) -> DataFrame:
    """Split each log request that was rejected as too large into two, each covering half of its block range."""
    midpoint = "(from_block + to_block) DIV 2"
    halves = f"stack(2, from_block, {midpoint}, {midpoint} + 1, to_block) AS (from_block, to_block)"
    return _build_get_logs_requests(
        oversized_requests.selectExpr("address", "swap_topic", halves)
    )


def build_block_requests(block_numbers: DataFrame) -> DataFrame:
    """Build one block header request per distinct ``block_number``."""
    numbers = block_numbers.select("block_number").dropna().distinct()
    return _build_rpc_requests(
        numbers,
        "eth_getBlockByNumber",
        """format_string('["0x%x",false]', block_number)""",
    )


def build_token_requests(tokens: DataFrame) -> DataFrame:
    """Build a ``symbol`` and a ``decimals`` call for each ``address``."""
    selectors = ", ".join(
        f"'{name}', '{SELECTORS[name]}'" for name in ("symbol", "decimals")
    )
    calls = tokens.selectExpr(
        "address", f"stack(2, {selectors}) AS (call_name, selector)"
    )
    return _build_eth_call_requests(calls, "address", "selector").drop("selector")


def build_lookup_requests(lookups: DataFrame) -> DataFrame:
    """Build a ``getPair`` or ``getPool`` call for each distinct factory, token pair and fee."""
    token_args = f"{addresses.to_word('token0')}, {addresses.to_word('token1')}"
    get_pair = f"concat('{SELECTORS['getPair']}', {token_args})"
    get_pool = (
        f"concat('{SELECTORS['getPool']}', {token_args}, format_string('%064x', fee))"
    )
    deduplicated = lookups.select(
        "factory_address", "token0", "token1", "fee"
    ).distinct()
    return _build_eth_call_requests(
        deduplicated, "factory_address", f"if(fee IS NULL, {get_pair}, {get_pool})"
    )


def _build_get_logs_requests(ranges: DataFrame) -> DataFrame:
    log_filter = (
        "named_struct('address', address, 'topics', array(swap_topic), "
        f"'fromBlock', {payloads.to_quantity('from_block')}, 'toBlock', {payloads.to_quantity('to_block')})"
    )
    return _build_rpc_requests(ranges, "eth_getLogs", f"to_json(array({log_filter}))")


def _build_eth_call_requests(
    df: DataFrame, contract_col: str, call_data_sql: str
) -> DataFrame:
    params_sql = f"""format_string('[{{"to":"%s","data":"%s"}},"latest"]', {contract_col}, {call_data_sql})"""
    return _build_rpc_requests(df, "eth_call", params_sql)


def _build_rpc_requests(df: DataFrame, rpc_method: str, params_sql: str) -> DataFrame:
    return df.withColumns(columns(rpc_method=f"'{rpc_method}'", params=params_sql))
