SELECT tx_hash, log_index, block_number, block_ts, dex, pool_address,
       net0::VARCHAR AS net0, net1::VARCHAR AS net1, trader
FROM log_swaps
