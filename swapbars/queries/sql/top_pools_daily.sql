WITH days AS (
    SELECT dex, trade_date, pool_address, symbol0, symbol1, count(*) AS n_trades,
           sum(volume0) AS volume0, sum(volume1) AS volume1
    FROM stored_trades
    GROUP BY ALL
),
ranked AS (
    SELECT dex, trade_date,
           row_number() OVER (PARTITION BY dex, trade_date ORDER BY n_trades DESC, pool_address) AS pool_rank,
           * EXCLUDE (dex, trade_date)
    FROM days
)
SELECT today.*, yesterday.pool_rank AS previous_rank
FROM ranked today
LEFT JOIN ranked yesterday
       ON yesterday.pool_address = today.pool_address AND yesterday.trade_date = today.trade_date - 1
WHERE today.pool_rank <= 10
