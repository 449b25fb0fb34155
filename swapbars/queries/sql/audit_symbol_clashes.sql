WITH keyed AS (
    SELECT address, symbol,
           translate(trim(symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS symbol_key,
           (SELECT count(*) FROM pool_contracts WHERE token0 = address)
               + (SELECT count(*) FROM pool_contracts WHERE token1 = address) AS n_pools
    FROM tokens
)
SELECT address, symbol, symbol_key, count(*) OVER (PARTITION BY symbol_key) AS n_tokens, n_pools,
       row_number() OVER (PARTITION BY symbol_key ORDER BY n_pools DESC, address) = 1 AS is_main
FROM keyed
WHERE symbol_key <> ''
QUALIFY n_tokens > 1
