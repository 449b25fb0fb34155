WITH legs AS (
    SELECT token0 AS token, symbol0 AS symbol, volume0 AS volume, side = 'buy' AS is_received, * FROM log_trades
    UNION ALL
    SELECT token1, symbol1, volume1, side = 'sell', * FROM log_trades
)
SELECT token, trade_date, symbol, count(*) AS n_trades, count(DISTINCT pool_address) AS n_pools,
       count(DISTINCT trader) AS n_traders, sum(volume) AS volume,
       coalesce(sum(volume) FILTER (is_received), 0) AS bought,
       coalesce(sum(volume) FILTER (NOT is_received), 0) AS sold
FROM legs
GROUP BY ALL
