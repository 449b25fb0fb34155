SELECT dex, token0, token1, time_bucket(INTERVAL 5 MINUTE, block_ts) AS start_ts, count(*) AS n_trades,
       count(*) FILTER (block_ts > '2026-03-04 12:00:15' OR fee = 10000 OR 9 IN (decimals0, decimals1)) AS n_recovered,
       sum(volume0) AS volume0, sum(volume1) AS volume1,
       sha256(sha256(string_agg(tx_hash, '' ORDER BY seq))) AS digest
FROM log_trades
GROUP BY ALL
