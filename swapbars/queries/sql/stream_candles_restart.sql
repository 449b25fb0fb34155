SELECT token0, token1, date_trunc('hour', block_ts) AS start_ts, count(*) AS n_trades, arg_min(price, seq) AS open,
       max(price) AS high, min(price) AS low, arg_max(price, seq) AS close, sum(volume1) AS volume1
FROM log_trades
WHERE price IS NOT NULL
GROUP BY ALL
