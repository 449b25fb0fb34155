WITH placed AS (
    SELECT *, t - (t - min(t - t % 86400) OVER (PARTITION BY dex, token0, token1)) % 420 AS start FROM log_trades
),
grid AS (
    SELECT dex, token0, token1, unnest(generate_series(min(start), max(start), 420)) AS start
    FROM placed
    GROUP BY dex, token0, token1
)
SELECT dex, token0, token1, make_timestamp(start * 1000000) AS start_ts,
       make_timestamp((start + 420) * 1000000) AS end_ts, count(seq) AS n_trades,
       coalesce(sum(volume0), 0) AS volume0, coalesce(sum(volume1), 0) AS volume1,
       sha256(sha256(coalesce(string_agg(tx_hash, '' ORDER BY t, seq), ''))) AS digest
FROM grid LEFT JOIN placed USING (dex, token0, token1, start)
GROUP BY ALL
