SELECT tx_hash, log_index, pool_address, block_number, block_ts, seen - t AS lag_seconds
FROM log_swaps WHERE t IS NOT NULL
