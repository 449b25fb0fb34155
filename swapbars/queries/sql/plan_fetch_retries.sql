WITH asked AS (
    SELECT address, successful, unnest(generate_series(from_block, to_block)) AS block
    FROM replies
    WHERE rpc_method = 'eth_getLogs' AND address IS NOT NULL AND from_block <= to_block
),
owed AS (
    SELECT address, block, block - row_number() OVER (PARTITION BY address ORDER BY block) AS run
    FROM asked
    GROUP BY address, block
    HAVING NOT bool_or(successful)
)
SELECT address, min(block) AS from_block, max(block) AS to_block, count(*) AS n_blocks
FROM owed
GROUP BY address, run
