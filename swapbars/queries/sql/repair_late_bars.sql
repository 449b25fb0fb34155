WITH bars AS (
    SELECT dex, token0, token1, time_bucket(INTERVAL 5 MINUTE, block_ts) AS start_ts, count(*) AS n_trades,
           count(*) FILTER (seen - t > 600) AS n_late, sum(volume0) AS volume0, sum(volume1) AS volume1,
           sha256(sha256(string_agg(tx_hash, '' ORDER BY seq))) AS digest
    FROM log_trades
    GROUP BY ALL
)
SELECT *, CASE WHEN n_late = 0 THEN 'kept' WHEN n_late = n_trades THEN 'inserted' ELSE 'replaced' END AS outcome
FROM bars
