WITH sizes AS (
    SELECT row_id, right(tx_hash, 64) AS tx_hash, block_ts, dex, token0, token1, layout,
           abs(if(regexp_full_match(COLUMNS('^amount.*'), '-?[0-9]{1,78}'), COLUMNS('^amount.*'), '0')::DOUBLE)
    FROM archive_swaps JOIN known_pools USING (pool_address)
),
recomputed AS (
    SELECT bar_id, count(row_id) AS n_swaps,
           coalesce(sum(if(layout = 'v2', amount0_in + amount0_out, amount0)), 0) AS raw0,
           coalesce(sum(if(layout = 'v2', amount1_in + amount1_out, amount1)), 0) AS raw1,
           sha256(sha256(coalesce(string_agg(tx_hash, '' ORDER BY block_ts, row_id), ''))) AS right_digest
    FROM archive_bars b
    LEFT JOIN sizes s ON s.dex = b.dex AND s.token0 = b.token0 AND s.token1 = b.token1
                     AND start_ts <= block_ts AND block_ts < end_ts
    GROUP BY bar_id
),
judged AS (
    SELECT *, raw0 / pow(10, a.decimals) AS v0, raw1 / pow(10, b.decimals) AS v1,
           digest IS NOT DISTINCT FROM right_digest AS digest_ok,
           (v0 IS NULL OR coalesce(abs(volume0 - v0) <= 1e-9 * v0, false))
               AND (v1 IS NULL OR coalesce(abs(volume1 - v1) <= 1e-9 * v1, false)) AS volumes_ok
    FROM archive_bars JOIN recomputed USING (bar_id)
    LEFT JOIN tokens a ON a.address = token0
    LEFT JOIN tokens b ON b.address = token1
)
SELECT bar_id, dex, token0, token1, make_timestamp(epoch_us(start_ts)) AS start_ts,
       make_timestamp(epoch_us(end_ts)) AS end_ts, n_swaps, v0 AS volume0, v1 AS volume1, right_digest AS digest,
       digest_ok, volumes_ok
FROM judged
WHERE NOT (digest_ok AND volumes_ok)
