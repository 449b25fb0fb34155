WITH trades AS (
    SELECT dex, token0, token1, layout, block_ts, block_number, log_index, tx_hash, volume0, volume1
    FROM log_trades
    UNION ALL
    SELECT dex, token0, token1, layout, block_ts, block_number, log_index, tx_hash,
           if(w0::VARCHAR = '0', w1, w3)::DOUBLE / pow(10, decimals0),
           if(w0::VARCHAR = '0', w3, w1)::DOUBLE / pow(10, decimals1)
    FROM read_logs JOIN described_pools USING (pool_address) JOIN timeline USING (block_number)
    WHERE layout = 'indexed' AND topics[1] = swap_topic AND w3 IS NOT NULL
      AND w0::VARCHAR || ' ' || w2::VARCHAR IN ('0 1', '1 0') AND decimals0 IS NOT NULL AND decimals1 IS NOT NULL
)
SELECT dex, token0, token1, layout, date_trunc('hour', block_ts) AS start_ts, count(*) AS n_trades,
       sum(volume0) AS volume0, sum(volume1) AS volume1,
       sha256(sha256(string_agg(tx_hash, '' ORDER BY block_number, log_index, tx_hash))) AS digest
FROM trades
GROUP BY ALL
