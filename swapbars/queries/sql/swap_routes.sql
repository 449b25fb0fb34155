WITH routes AS (
    SELECT tx_hash, count(*) AS n_swaps, count(DISTINCT pool_address) AS n_pools, count(DISTINCT dex) AS n_dexes,
           list(paid_token ORDER BY seq) AS pays, list(received_token ORDER BY seq) AS gets,
           string_agg(pool_address, '>' ORDER BY seq) AS pool_path
    FROM sided_swaps
    GROUP BY tx_hash
    HAVING count(*) >= 2
)
SELECT tx_hash, n_swaps, n_pools, n_dexes, pays[1] AS token_in, gets[-1] AS token_out, pool_path,
       CASE WHEN pays[2:] = gets[:-2] THEN if(pays[1] = gets[-1], 'cycle', 'chain')
            WHEN list_unique(pays) = 1 AND list_unique(gets) = 1 THEN 'split'
            ELSE 'mixed'
       END AS kind
FROM routes
