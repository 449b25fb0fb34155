WITH routes AS (
    SELECT count(*) AS n_swaps, list(paid_token ORDER BY seq) AS pays, list(received_token ORDER BY seq) AS gets,
           arg_max_null(trader, seq) AS trader,
           arg_max(received::VARCHAR, seq)::BIGNUM - arg_min(paid::VARCHAR, seq)::BIGNUM AS gain
    FROM sided_swaps
    GROUP BY tx_hash
    HAVING count(DISTINCT pool_address) >= 2
)
SELECT trader, pays[1] AS token, count(*) AS n_cycles, count(*) FILTER (gain::DOUBLE > 0) AS n_gaining,
       max(n_swaps) AS longest, sum(gain)::VARCHAR AS total_gain
FROM routes
WHERE pays[2:] = gets[:-2] AND pays[1] = gets[-1] AND trader IS NOT NULL
GROUP BY ALL
