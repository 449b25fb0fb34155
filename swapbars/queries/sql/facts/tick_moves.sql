SELECT pool_address, net1::VARCHAR AS raw, decimals1, tick - lag(tick) OVER pool AS y
FROM log_trades
WHERE layout = 'v3'
WINDOW pool AS (PARTITION BY pool_address ORDER BY seq)
QUALIFY t - lag(t) OVER pool <= 300
