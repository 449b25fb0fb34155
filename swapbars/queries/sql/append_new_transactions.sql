SELECT tx_hash, log_index, dex, token0, token1, pool_address,
       rank() OVER (PARTITION BY dex, token0, token1, tx_hash ORDER BY fee NULLS FIRST, pool_address) = 1 AS appended
FROM log_swaps
