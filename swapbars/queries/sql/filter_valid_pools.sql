SELECT * FROM pool_registry WHERE trim(pool_address, ' ') NOT IN ('', '0x' || repeat('0', 40))
