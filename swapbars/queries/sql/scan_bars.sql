WITH daily AS (
    SELECT sha256(sha256(string_agg(tx_hash, '' ORDER BY seq))) AS digest,
           trade_date::TIMESTAMP AS start_ts, trade_date + INTERVAL 1 DAY AS end_ts,
           nullif(min(symbol0), '') AS symbol0, nullif(min(symbol1), '') AS symbol1,
           sum(volume0) AS volume0, sum(volume1) AS volume1, avg(price) AS mean_price
    FROM stored_trades
    GROUP BY dex, token0, token1, trade_date
)
SELECT * REPLACE (NULL::DOUBLE AS mean_price) FROM daily
UNION ALL
SELECT * REPLACE (NULL::DOUBLE AS volume0) FROM daily
