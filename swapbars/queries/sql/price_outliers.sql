SELECT row_id, pool_address, block_ts, price, median(price) OVER market AS median_price,
       price / median(price) OVER market AS price_ratio, count(*) OVER market AS n_prices
FROM priced_trades
WINDOW market AS (PARTITION BY token0, token1, t // 3600)
QUALIFY n_prices >= 5 AND price_ratio NOT BETWEEN 0.9 AND 1.1
