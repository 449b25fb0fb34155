WITH compared AS (
    SELECT *, lag(pow(w2::DOUBLE / pow(2, 96), 2) * pow(10, decimals0 - decimals1)) OVER pool AS spot_before,
           tick - lag(tick) OVER pool AS tick_move
    FROM log_trades
    WHERE layout = 'v3'
    WINDOW pool AS (PARTITION BY pool_address ORDER BY seq)
)
SELECT tx_hash, log_index, pool_address, side, price, spot_before,
       CASE WHEN spot_before = 0 THEN NULL WHEN side = 'buy' THEN price / spot_before ELSE spot_before / price
       END AS cost_ratio,
       tick_move
FROM compared
WHERE side IS NOT NULL AND tick_move IS NOT NULL
