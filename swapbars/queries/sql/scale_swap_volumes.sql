SELECT row_id, dex, token0, token1, symbol0, symbol1, block_ts, volume0, volume1, price, side FROM saved_swaps
