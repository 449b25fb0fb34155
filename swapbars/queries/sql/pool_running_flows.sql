WITH hourly AS (
    SELECT pool_address, date_trunc('hour', block_ts) AS start_ts, count(*) AS n_swaps,
           sum(net0) AS sum0, sum(net1) AS sum1
    FROM log_swaps
    WHERE t IS NOT NULL
    GROUP BY ALL
)
SELECT a.pool_address, a.start_ts, a.n_swaps, a.sum0::VARCHAR AS net0, a.sum1::VARCHAR AS net1,
       sum(b.sum0)::VARCHAR AS running0, sum(b.sum1)::VARCHAR AS running1
FROM hourly a JOIN hourly b ON b.pool_address = a.pool_address AND b.start_ts <= a.start_ts
GROUP BY ALL
