WITH bounds AS (
    SELECT coalesce(min(block_number) FILTER (block_ts >= '2026-03-03 12:00:00'), max(block_number) + 1)
               AS first_run_from
    FROM timeline
)
SELECT tx_hash, log_index, dex, pool_address, block_number, block_ts,
       if(block_number >= (SELECT first_run_from FROM bounds), 1, 2) AS run_no
FROM log_swaps JOIN period_blocks ON block_number BETWEEN first_block AND last_block
