WITH valued AS (
    SELECT *, if(stable1, volume1, volume0) AS dollar_volume,
           lpad(if(stable1, gross1 || repeat('0', 255 - decimals1), gross0 || repeat('0', 255 - decimals0)),
                340, '0') AS exact
    FROM log_trades
    WHERE stable0 OR stable1
)
SELECT trade_date, row_number() OVER (PARTITION BY trade_date ORDER BY exact DESC, seq) AS trade_rank,
       tx_hash, log_index, pool_address, trader, side, dollar_volume
FROM valued
QUALIFY trade_rank <= 100
