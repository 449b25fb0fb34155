WITH placed AS (
    SELECT *, t - (t - min(t - t % 86400) OVER (PARTITION BY dex, token0, token1)) % 420 AS start FROM stored_trades
)
SELECT dex, token0, token1, make_timestamp(start * 1000000) AS start_ts,
       make_timestamp((start + 420) * 1000000) AS end_ts,
       count(*) AS n_trades, sum(volume0) AS volume0, sum(volume1) AS volume1,
       sha256(sha256(string_agg(tx_hash, '' ORDER BY seq))) AS digest
FROM placed
GROUP BY ALL
