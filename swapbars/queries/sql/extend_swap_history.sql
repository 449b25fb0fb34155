WITH history AS (
    SELECT dex, token0, token1, trade_date, true AS is_old, volume0, volume1 FROM stored_trades
    UNION ALL
    SELECT dex, token0, token1, trade_date, false, volume0, volume1
    FROM log_trades ANTI JOIN saved_swaps USING (pool_address, tx_hash)
)
SELECT dex, token0, token1, trade_date, count(*) FILTER (is_old) AS n_old, count(*) FILTER (NOT is_old) AS n_new,
       sum(volume0) AS volume0, sum(volume1) AS volume1
FROM history
GROUP BY ALL
