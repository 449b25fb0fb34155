WITH meanings AS (
    SELECT dex || '-' || token_a_name || '-' || token_b_name || '.csv' AS file_name,
           list(DISTINCT [least(token_a, token_b), greatest(token_a, token_b)]) AS pairs,
           if(len(pairs) = 1, pairs[1][1], NULL) AS token0, if(len(pairs) = 1, pairs[1][2], NULL) AS token1
    FROM probes
    WHERE pool_address IS NOT NULL
    GROUP BY file_name
),
lines AS (
    SELECT line_id, dex, layout, file_name[strpos(file_name, '-') + 1:-5] AS pair_label, token0, token1,
           string_split(if(ends_with(line_text, chr(13)), left(line_text, -1), line_text), ',') AS cells,
           try_strptime(cells[-1], '%Y-%m-%d %H:%M:%S') AS block_ts,
           list_transform(cells, lambda cell: abs(if(regexp_full_match(cell, '-?[0-9]{1,78}'), cell, '0')::DOUBLE))
               AS sizes,
           (sizes[2] + if(layout = 'v2', sizes[4], 0)) / pow(10, a.decimals) AS v0,
           (sizes[3] + if(layout = 'v2', sizes[5], 0)) / pow(10, b.decimals) AS v1,
           CASE WHEN pairs IS NULL THEN 'unknown_label'
                WHEN token0 IS NULL THEN 'ambiguous_label'
                WHEN a.decimals IS NULL OR b.decimals IS NULL THEN 'no_decimals'
                ELSE 'ok'
           END AS status
    FROM swap_file_lines
    JOIN protocols ON dex = split_part(file_name, '-', 1) AND layout IN ('v2', 'v3')
    LEFT JOIN meanings USING (file_name)
    LEFT JOIN tokens a ON a.address = token0
    LEFT JOIN tokens b ON b.address = token1
)
SELECT dex, pair_label, token0, token1, status, time_bucket(INTERVAL 5 MINUTE, block_ts) AS start_ts,
       time_bucket(INTERVAL 5 MINUTE, block_ts) + INTERVAL 5 MINUTE AS end_ts, count(*) AS n_trades,
       sum(v0) AS volume0, sum(v1) AS volume1, avg(v1 / v0) FILTER (v0 > 0 AND v1 > 0) AS mean_price,
       sha256(sha256(string_agg(right(cells[1], 64), '' ORDER BY block_ts, line_id))) AS digest
FROM lines
WHERE len(cells) = if(layout = 'v2', 8, 7) AND regexp_full_match(cells[1], '(0x)?[0-9a-f]{64}')
  AND strftime(block_ts, '%Y-%m-%d %H:%M:%S') = cells[-1]
GROUP BY ALL
