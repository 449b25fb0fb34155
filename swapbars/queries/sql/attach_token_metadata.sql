SELECT pool_address, dex, token0, token1, symbol0, decimals0, symbol1, decimals1 FROM described_pools
