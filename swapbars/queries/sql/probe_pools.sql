SELECT dex, fee, token_a, token_b, pool_address FROM probes
