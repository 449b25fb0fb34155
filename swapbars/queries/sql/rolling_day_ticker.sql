WITH moments AS (
    SELECT DISTINCT token0, token1, date_trunc('hour', block_ts) + INTERVAL 1 HOUR AS as_of_ts FROM stored_trades
)
SELECT token0, token1, as_of_ts, count(*) AS n_trades, sum(volume0) AS volume0, sum(volume1) AS volume1,
       max(price) AS high, min(price) AS low, arg_max(price, seq) AS last_price,
       arg_max(price, seq) / arg_min(price, seq) AS change_ratio
FROM moments JOIN stored_trades USING (token0, token1)
WHERE block_ts >= as_of_ts - INTERVAL 24 HOUR AND block_ts < as_of_ts
GROUP BY ALL
