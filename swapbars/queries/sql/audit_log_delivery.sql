WITH deliveries AS (
    SELECT tx_hash, log_index, date_trunc('hour', block_ts) AS start_ts, epoch(seen_at)::BIGINT - t AS delay,
           count(*) AS copies
    FROM chain_logs JOIN timeline USING (block_number)
    GROUP BY ALL
)
SELECT start_ts, count(*) AS n_logs, sum(copies - 1)::BIGINT AS n_redelivered, count(*) FILTER (delay > 600) AS n_late,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay, max(delay) AS max_delay
FROM deliveries
GROUP BY start_ts
