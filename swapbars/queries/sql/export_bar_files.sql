WITH hourly AS (
    SELECT sha256(sha256(string_agg(tx_hash, '' ORDER BY seq))) AS digest, date_trunc('hour', block_ts) AS start_ts,
           date_trunc('hour', block_ts) + INTERVAL 1 HOUR AS end_ts,
           nullif(symbol0, '') AS symbol0, nullif(symbol1, '') AS symbol1,
           sum(volume0) AS volume0, sum(volume1) AS volume1, dex, token0, token1
    FROM stored_trades
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY token0, token1 ORDER BY dex, start_ts) AS bar_no FROM hourly
