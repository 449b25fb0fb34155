WITH levels AS (
    SELECT token0, token1, trade_date, price_level, pow(1.01::DOUBLE, price_level) AS level_price,
           count(*) AS n_trades, sum(volume0) AS volume0, sum(volume1) AS volume1
    FROM (SELECT *, round(ln(price) / ln(1.01::DOUBLE))::INT AS price_level FROM priced_trades)
    GROUP BY ALL
)
SELECT *, volume1 / sum(volume1) OVER (PARTITION BY token0, token1, trade_date) AS volume_share FROM levels
