"""Input table schemas and the key columns shared across jobs."""

PAIR_KEY = ("token0", "token1")
SERIES_KEY = ("dex", *PAIR_KEY)
POOL_KEY = ("pool_address",)
LOG_KEY = ("tx_hash", "log_index")
CHAIN_ORDER = ("block_number", "log_index", "tx_hash")

FACTORIES_SCHEMA = (
    "dex STRING, factory_address STRING, factory_abi STRING, get_function STRING"
)
TOKEN_PAIRS_SCHEMA = (
    "token_a STRING, token_b STRING, token_a_name STRING, token_b_name STRING"
)
PROTOCOLS_SCHEMA = "dex STRING, layout STRING, swap_topic STRING"
TOKENS_SCHEMA = "address STRING, symbol STRING, decimals INT, is_stable BOOLEAN"
POOL_REGISTRY_SCHEMA = (
    "factory_address STRING, token0 STRING, token1 STRING, fee INT, pool_address STRING"
)
POOL_CONTRACTS_SCHEMA = (
    "pool_address STRING, dex STRING, token0 STRING, token1 STRING, fee INT"
)
CHAIN_BLOCKS_SCHEMA = "block_number BIGINT, block_ts TIMESTAMP"
CHAIN_LOGS_SCHEMA = (
    "tx_hash STRING, log_index BIGINT, block_number BIGINT, address STRING, topics ARRAY<STRING>, "
    "data STRING, seen_at TIMESTAMP"
)
STORED_SWAPS_SCHEMA = (
    "row_id BIGINT, pool_address STRING, tx_hash STRING, amount0_in STRING, amount1_in STRING, "
    "amount0_out STRING, amount1_out STRING, sender STRING, recipient STRING, amount0 STRING, "
    "amount1 STRING, sqrt_price_x96 STRING, liquidity STRING, tick INT, block_ts TIMESTAMP"
)
SWAP_FILE_LINES_SCHEMA = "line_id BIGINT, file_name STRING, line_text STRING"
BAR_BATCHES_SCHEMA = (
    "row_id BIGINT, run_no INT, dex STRING, digest STRING, start_ts TIMESTAMP, end_ts TIMESTAMP, "
    "symbol0 STRING, symbol1 STRING, volume0 DOUBLE, volume1 DOUBLE, volume DOUBLE, price DOUBLE"
)
NODE_REPLIES_SCHEMA = (
    "reply_id BIGINT, rpc_method STRING, address STRING, call_name STRING, from_block BIGINT, "
    "to_block BIGINT, body STRING"
)
ARCHIVE_BARS_SCHEMA = (
    "bar_id BIGINT, dex STRING, token0 STRING, token1 STRING, start_ts TIMESTAMP, end_ts TIMESTAMP, "
    "digest STRING, volume0 DOUBLE, volume1 DOUBLE"
)

INPUT_TABLE_SCHEMAS = {
    "factories": FACTORIES_SCHEMA,
    "token_pairs": TOKEN_PAIRS_SCHEMA,
    "protocols": PROTOCOLS_SCHEMA,
    "tokens": TOKENS_SCHEMA,
    "pool_registry": POOL_REGISTRY_SCHEMA,
    "pool_contracts": POOL_CONTRACTS_SCHEMA,
    "chain_blocks": CHAIN_BLOCKS_SCHEMA,
    "chain_logs": CHAIN_LOGS_SCHEMA,
    "stored_swaps": STORED_SWAPS_SCHEMA,
    "swap_file_lines": SWAP_FILE_LINES_SCHEMA,
    "bar_batches": BAR_BATCHES_SCHEMA,
    "node_replies": NODE_REPLIES_SCHEMA,
    "archive_swaps": STORED_SWAPS_SCHEMA,
    "archive_bars": ARCHIVE_BARS_SCHEMA,
}
