SELECT dex, token0, token1, time_bucket(INTERVAL 5 MINUTE, block_ts) AS start_ts,
       time_bucket(INTERVAL 5 MINUTE, block_ts) + INTERVAL 5 MINUTE AS end_ts, count(*) AS n_trades,
       arg_min(price, seq) AS open, max(price) AS high, min(price) AS low, arg_max(price, seq) AS close,
       sum(volume0) AS volume0, sum(volume1) AS volume1
FROM log_trades
WHERE block_ts >= '2026-03-02' AND block_ts < '2026-03-06'
GROUP BY ALL
