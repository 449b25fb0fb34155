WITH marked AS (
    SELECT *, coalesce(t - lag(t) OVER (PARTITION BY trader ORDER BY seq) > 1800, true) AS opens
    FROM log_swaps
    WHERE t IS NOT NULL AND trader IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY trader ORDER BY seq) AS session_no FROM marked)
SELECT trader, session_no, min(block_ts) AS start_ts, max(block_ts) AS end_ts, count(*) AS n_swaps,
       count(DISTINCT tx_hash) AS n_transactions, count(DISTINCT pool_address) AS n_pools
FROM numbered
GROUP BY ALL
