SELECT tx_hash, log_index, block_number, block_ts, dex, pool_address,
       if(layout = 'v2', w0::VARCHAR, NULL) AS amount0_in,
       if(layout = 'v2', w1::VARCHAR, NULL) AS amount1_in,
       if(layout = 'v2', w2::VARCHAR, NULL) AS amount0_out,
       if(layout = 'v2', w3::VARCHAR, NULL) AS amount1_out,
       if(layout = 'v2', '0x' || right(topics[2], 40), NULL) AS sender,
       if(layout = 'v2', trader, NULL) AS recipient,
       if(layout = 'v3', signed0::VARCHAR, NULL) AS amount0,
       if(layout = 'v3', signed1::VARCHAR, NULL) AS amount1,
       if(layout = 'v3', w2::VARCHAR, NULL) AS sqrt_price_x96,
       if(layout = 'v3', w3::VARCHAR, NULL) AS liquidity,
       tick
FROM log_swaps JOIN period_blocks ON block_number BETWEEN first_block AND last_block
