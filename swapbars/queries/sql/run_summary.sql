WITH fetched AS (
    SELECT tx_hash, log_index, fault
    FROM swap_logs JOIN period_blocks ON block_number IS NULL OR block_number BETWEEN first_block AND last_block
    WHERE pool_address IN (SELECT pool_address FROM probes)
),
traded AS (SELECT * FROM log_trades SEMI JOIN fetched USING (tx_hash, log_index)),
spans AS (SELECT max(t // 300) - min(t // 300) + 1 AS bars FROM traded GROUP BY dex, token0, token1)
SELECT 'factories_rejected' AS metric, count(reject_reason) AS total FROM catalog_rows
UNION ALL SELECT 'pairs_rejected', count(*) FROM pair_rows WHERE token_a IS NULL OR token_b IS NULL
UNION ALL SELECT 'pools_found', count(pool_address) FROM probes
UNION ALL SELECT 'pools_missed', count(*) FROM probes WHERE pool_address IS NULL
UNION ALL SELECT 'logs_fetched', count(*) FROM fetched
UNION ALL SELECT 'logs_decoded', count(*) FROM fetched WHERE fault IS NULL
UNION ALL SELECT 'logs_failed', count(fault) FROM fetched
UNION ALL SELECT 'swaps_without_time', count(*) - count(t) FROM log_swaps SEMI JOIN fetched USING (tx_hash, log_index)
UNION ALL SELECT 'swaps_in_bars', count(*) FROM traded
UNION ALL SELECT 'bars', coalesce(sum(bars), 0)::BIGINT FROM spans
