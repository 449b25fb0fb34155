SELECT dex, factory_address, if(fee IS NULL, 'getPair', 'getPool') AS method, fee,
       least(token_a, token_b) AS token0, greatest(token_a, token_b) AS token1
FROM probes
