WITH traded AS (
    SELECT dex, token0, token1, symbol0, symbol1, time_bucket(INTERVAL 5 MINUTE, block_ts) AS start_ts,
           count(*) AS n, sum(volume0) AS v0, sum(volume1) AS v1, string_agg(tx_hash, '' ORDER BY seq) AS hashes
    FROM stored_trades
    GROUP BY ALL
),
grid AS (
    SELECT dex, token0, token1, symbol0, symbol1,
           unnest(generate_series(min(start_ts), max(start_ts), INTERVAL 5 MINUTE)) AS start_ts
    FROM traded
    GROUP BY dex, token0, token1, symbol0, symbol1
)
SELECT dex, token0, token1, start_ts, start_ts + INTERVAL 5 MINUTE AS end_ts, grid.symbol0, grid.symbol1,
       coalesce(n, 0) AS n_trades, coalesce(v0, 0) AS volume0, coalesce(v1, 0) AS volume1,
       sha256(sha256(coalesce(hashes, ''))) AS digest
FROM grid LEFT JOIN traded USING (dex, token0, token1, start_ts)
