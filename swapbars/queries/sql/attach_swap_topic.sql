SELECT pool_address, dex, layout, swap_topic FROM pool_contracts LEFT JOIN known_pools USING (pool_address, dex)
