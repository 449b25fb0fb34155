SELECT dex, token0, token1, time_bucket(INTERVAL 5 MINUTE, block_ts) AS start_ts,
       time_bucket(INTERVAL 5 MINUTE, block_ts) + INTERVAL 5 MINUTE AS end_ts, count(*) AS n_trades,
       sum(volume0) AS volume0, sum(volume1) AS volume1, avg(price) AS mean_price,
       sha256(sha256(string_agg(tx_hash, '' ORDER BY seq))) AS digest
FROM log_trades
GROUP BY ALL
