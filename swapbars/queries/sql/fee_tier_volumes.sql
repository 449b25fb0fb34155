WITH days AS (
    SELECT pool_address, trade_date, dex, token0, token1, fee, count(*) AS n_trades,
           sum(volume0) AS volume0, sum(volume1) AS volume1,
           sum(if(net0 > 0, volume0, 0) * fee / 1e6) AS fees0, sum(if(net1 > 0, volume1, 0) * fee / 1e6) AS fees1
    FROM stored_trades
    WHERE layout = 'v3'
    GROUP BY ALL
)
SELECT *, volume1 / nullif(sum(volume1) OVER (PARTITION BY dex, token0, token1, trade_date), 0) AS volume_share
FROM days
