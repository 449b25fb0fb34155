SELECT tx_hash, log_index, block_number, pool_address, dex, fault AS reject_reason
FROM swap_logs WHERE fault IS NOT NULL
UNION ALL
SELECT tx_hash, log_index, block_number, pool_address, dex, 'unknown_dex'
FROM distinct_logs JOIN pool_contracts USING (pool_address) ANTI JOIN known_pools USING (pool_address)
