WITH in_range AS (
    SELECT pool_address, count(*) AS n_swaps, count(t + decimals0 + decimals1) AS n_trades
    FROM log_swaps JOIN period_blocks ON block_number BETWEEN first_block AND last_block
    GROUP BY ALL
),
missed AS (
    SELECT token_a, token_b, count(*) AS n_lookups FROM probes WHERE pool_address IS NULL GROUP BY ALL
),
found AS (
    SELECT token_a, token_b, count(*) AS n_pools, count(layout) AS n_known,
           sum(n_swaps)::BIGINT AS n_swaps, sum(n_trades)::BIGINT AS n_trades
    FROM (SELECT DISTINCT token_a, token_b, pool_address FROM probes WHERE pool_address IS NOT NULL)
    LEFT JOIN known_pools USING (pool_address)
    LEFT JOIN in_range USING (pool_address)
    GROUP BY ALL
)
SELECT token_a, token_b, coalesce(n_lookups, 0) // count(*) OVER (PARTITION BY token_a, token_b) AS n_missed,
       coalesce(n_pools, 0) AS n_pools, coalesce(n_swaps, 0) AS n_swaps, coalesce(n_trades, 0) AS n_trades,
       CASE WHEN token_a IS NULL OR token_b IS NULL THEN 'bad_address'
            WHEN n_known IS NULL THEN 'no_pool'
            WHEN n_known = 0 THEN 'unknown_pool'
            WHEN found.n_swaps IS NULL THEN 'no_swaps'
            WHEN found.n_trades = 0 THEN 'no_trades'
            ELSE 'ok'
       END AS status
FROM pair_rows LEFT JOIN missed USING (token_a, token_b) LEFT JOIN found USING (token_a, token_b)
