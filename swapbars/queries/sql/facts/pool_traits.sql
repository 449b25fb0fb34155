WITH hours AS (
    SELECT pool_address, t // 3600 AS hour, count(*) AS n, count(*) FILTER (side = 'buy') AS buys
    FROM stored_trades
    GROUP BY ALL
)
SELECT pool_address, sum(n)::BIGINT AS n_trades, count(*) AS active_hours,
       sum(buys) / sum(n) AS buy_share, max(n) / sum(n) AS peak_share
FROM hours
GROUP BY ALL
