WITH compared AS (
    SELECT *, min(close) OVER market AS low_price, max(close) OVER market AS high_price
    FROM five_minute_closes
    WINDOW market AS (PARTITION BY token0, token1, start_ts)
)
SELECT token0, token1, start_ts, count(*) AS n_dexes,
       min(dex) FILTER (close <= low_price * (1 + 1e-12)) AS low_dex, low_price,
       min(dex) FILTER (close >= high_price * (1 - 1e-12)) AS high_dex, high_price,
       high_price / low_price AS spread_ratio
FROM compared
GROUP BY ALL
HAVING count(*) >= 2
