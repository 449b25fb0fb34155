WITH gaps AS (
    SELECT block_number + 1 AS from_block, lead(block_number) OVER chain - 1 AS to_block,
           block_ts AS before_ts, lead(block_ts) OVER chain AS after_ts
    FROM timeline
    WINDOW chain AS (ORDER BY block_number)
    QUALIFY from_block <= to_block
)
SELECT from_block, to_block, to_block - from_block + 1 AS n_blocks, before_ts, after_ts,
       count(tx_hash) AS n_logs, count(DISTINCT pool_address) AS n_addresses
FROM gaps LEFT JOIN distinct_logs ON block_number BETWEEN from_block AND to_block
GROUP BY ALL
