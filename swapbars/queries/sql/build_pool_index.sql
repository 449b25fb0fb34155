SELECT dex, factory_address, fee, token_a, token_a_name, token_b, token_b_name, pool_address
FROM probes
WHERE pool_address IS NOT NULL
