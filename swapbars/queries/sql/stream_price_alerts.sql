SELECT pool_address, time_bucket(INTERVAL 5 MINUTE, block_ts) AS start_ts, count(price) AS n_trades,
       min(price) AS low, max(price) AS high, max(price) / min(price) AS swing
FROM log_trades
GROUP BY ALL
HAVING n_trades >= 3 AND swing > 1.05
