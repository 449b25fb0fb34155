WITH runs AS (
    SELECT 1 AS run_no, first_block,
           (SELECT coalesce(min(block_number) FILTER (block_ts >= '2026-03-04 12:00'), max(block_number) + 1)
            FROM timeline) AS last_block
    FROM period_blocks
    UNION ALL
    SELECT 2, first_block, last_block FROM period_blocks
),
offered AS (
    SELECT * FROM log_swaps JOIN runs ON block_number BETWEEN first_block AND last_block
    WHERE pool_address IN (SELECT pool_address FROM probes)
),
swap_rows AS (
    SELECT concat(dex, '-', labels, '.csv') AS file_name, run_no, seq,
           CASE layout WHEN 'v2' THEN concat_ws(',', tx_hash, w0, w1, w2, w3, topics[2][3:], topics[3][3:])
                       ELSE concat_ws(',', tx_hash, signed0, signed1, w2, w3, tick)
           END || ',' || coalesce(strftime(block_ts, '%Y-%m-%d %H:%M:%S'), '') AS line_text
    FROM offered
    JOIN (SELECT DISTINCT pool_address, concat(token_a_name, '-', token_b_name) AS labels FROM probes)
         USING (pool_address)
    QUALIFY run_no = min(run_no) OVER (PARTITION BY file_name, tx_hash)
),
traded AS (
    SELECT run_no, dex, token0, token1, concat(symbol0, '-', symbol1, '-5min.csv') AS file_name, t - t % 300 AS start,
           sum(volume0) AS v0, sum(volume1) AS v1, string_agg(tx_hash, '' ORDER BY seq) AS hashes
    FROM offered
    WHERE t IS NOT NULL AND decimals0 IS NOT NULL AND decimals1 IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT run_no, dex, token0, token1, file_name, unnest(generate_series(min(start), max(start), 300)) AS start
    FROM traded
    GROUP BY run_no, dex, token0, token1, file_name
),
all_bars AS (
    SELECT file_name, run_no, row_number() OVER (ORDER BY run_no, dex, token0, token1, start) AS seq,
           sha256(sha256(coalesce(hashes, ''))) AS digest, make_timestamp(start * 1000000) AS start_ts,
           coalesce(v0, 0) AS volume0, coalesce(v1, 0) AS volume1
    FROM grid LEFT JOIN traded USING (run_no, dex, token0, token1, file_name, start)
)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY run_no, seq) AS row_no,
       line_text, digest, start_ts, volume0, volume1
FROM (
    SELECT * FROM swap_rows
    UNION ALL BY NAME
    SELECT * FROM all_bars QUALIFY seq = min(seq) OVER (PARTITION BY file_name, digest)
)
WHERE NOT contains(file_name, '/') AND NOT contains(file_name, chr(0)) AND strlen(file_name) <= 255
