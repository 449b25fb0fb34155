WITH traded AS (
    SELECT dex, token0, token1, symbol0, symbol1, t - t % 300 AS start,
           sum(volume0) AS v0, sum(volume1) AS v1, string_agg(tx_hash, '' ORDER BY seq) AS hashes
    FROM stored_trades
    GROUP BY ALL
),
grid AS (
    SELECT dex, token0, token1, symbol0, symbol1, unnest(generate_series(min(start), max(start), 300)) AS start
    FROM traded
    GROUP BY dex, token0, token1, symbol0, symbol1
),
offered AS (
    SELECT digest, epoch(start_ts)::BIGINT AS start, (epoch(end_ts) - epoch(start_ts))::BIGINT AS interval_seconds,
           coalesce(symbol0, '') AS symbol0, coalesce(symbol1, '') AS symbol1, volume0, volume1, volume, price,
           false AS is_new, row_number() OVER (ORDER BY run_no, row_id) AS place
    FROM bar_batches
    UNION ALL
    SELECT sha256(sha256(coalesce(hashes, ''))), start, 300, coalesce(grid.symbol0, ''), coalesce(grid.symbol1, ''),
           coalesce(v0, 0), coalesce(v1, 0), NULL, NULL, true, row_number() OVER (ORDER BY dex, token0, token1, start)
    FROM grid LEFT JOIN traded USING (dex, token0, token1, start)
),
kept AS (
    SELECT *
    FROM offered
    QUALIFY NOT bool_or(is_new) OVER (PARTITION BY symbol0, symbol1, interval_seconds)
         OR row_number() OVER (PARTITION BY symbol0, symbol1, interval_seconds, digest ORDER BY is_new, place) = 1
)
SELECT digest, make_timestamp(start * 1000000) AS start_ts,
       make_timestamp((start + interval_seconds) * 1000000) AS end_ts,
       symbol0, symbol1, volume0, volume1, volume, price, interval_seconds,
       row_number() OVER (PARTITION BY symbol0, symbol1, interval_seconds ORDER BY is_new, place) AS bar_no
FROM kept
