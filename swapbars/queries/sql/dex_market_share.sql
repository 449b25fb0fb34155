WITH totals AS (
    SELECT trade_date, dex, count(*) AS n_trades, count(DISTINCT tx_hash) AS n_transactions,
           count(DISTINCT pool_address) AS n_pools,
           sum(CASE WHEN stable1 THEN volume1 WHEN stable0 THEN volume0 ELSE 0 END) AS stable_volume
    FROM stored_trades
    GROUP BY CUBE (trade_date, dex)
    HAVING count(*) > 0
)
SELECT own.*, own.stable_volume / nullif(everyone.stable_volume, 0) AS volume_share
FROM totals own JOIN totals everyone ON everyone.dex IS NULL AND everyone.trade_date IS NOT DISTINCT FROM own.trade_date
