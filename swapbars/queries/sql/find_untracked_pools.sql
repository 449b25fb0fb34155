SELECT pool_address AS address, dex, token0, token1, fee, count(*) AS n_logs, count(DISTINCT tx_hash) AS n_transactions,
       min(block_number) AS first_block, max(block_number) AS last_block
FROM distinct_logs LEFT JOIN pool_contracts USING (pool_address) ANTI JOIN probes USING (pool_address)
WHERE topics[1] IN (SELECT swap_topic FROM protocols)
GROUP BY ALL
