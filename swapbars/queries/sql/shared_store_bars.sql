WITH kinds AS (
    SELECT 300::BIGINT AS interval_seconds, first_block, last_block FROM period_blocks
    UNION ALL
    SELECT 3600, (SELECT coalesce(min(block_number) FILTER (block_ts >= '2026-03-03 12:00'), max(block_number) + 1)
                  FROM timeline), last_block
    FROM period_blocks
),
traded AS (
    SELECT dex, token0, token1, interval_seconds, t - t % interval_seconds AS start,
           count(*) AS n, sum(volume0) AS v0, sum(volume1) AS v1, string_agg(tx_hash, '' ORDER BY seq) AS hashes
    FROM log_trades JOIN kinds ON block_number BETWEEN first_block AND last_block
    WHERE pool_address IN (SELECT pool_address FROM probes)
    GROUP BY ALL
),
grid AS (
    SELECT dex, token0, token1, interval_seconds,
           unnest(generate_series(min(start), max(start), interval_seconds)) AS start
    FROM traded
    GROUP BY dex, token0, token1, interval_seconds
)
SELECT dex, token0, token1, interval_seconds, make_timestamp(start * 1000000) AS start_ts,
       make_timestamp((start + interval_seconds) * 1000000) AS end_ts,
       coalesce(n, 0) AS n_trades, coalesce(v0, 0) AS volume0, coalesce(v1, 0) AS volume1,
       sha256(sha256(coalesce(hashes, ''))) AS digest
FROM grid LEFT JOIN traded USING (dex, token0, token1, interval_seconds, start)
