SELECT dex, token0, token1, row_number() OVER (PARTITION BY dex, token0, token1 ORDER BY seq) AS line_no,
       CASE layout WHEN 'v2' THEN concat_ws(',', tx_hash, w0, w1, w2, w3, topics[2][3:], topics[3][3:])
                   ELSE concat_ws(',', tx_hash, signed0, signed1, w2, w3, tick)
       END || ',' || coalesce(strftime(block_ts, '%Y-%m-%d %H:%M:%S'), '') AS line_text
FROM log_swaps
