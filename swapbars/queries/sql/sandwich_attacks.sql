WITH moves AS (
    SELECT tx_hash, log_index, pool_address, block_number, trader, side, seq, paid::VARCHAR AS paid,
           received::VARCHAR AS received,
           lead(seq) OVER (PARTITION BY pool_address, block_number, trader ORDER BY seq) AS next_seq
    FROM sided_swaps
    WHERE trader IS NOT NULL
)
SELECT f.tx_hash AS front_tx_hash, f.log_index AS front_log_index, b.tx_hash AS back_tx_hash,
       b.log_index AS back_log_index, f.pool_address, f.block_number, f.trader, f.side, count(*) AS n_victims,
       (b.received::BIGNUM - f.paid::BIGNUM)::VARCHAR AS gain
FROM moves f
JOIN moves b ON b.seq = f.next_seq AND b.side <> f.side AND b.tx_hash <> f.tx_hash
JOIN moves v ON v.pool_address = f.pool_address AND v.block_number = f.block_number AND v.side = f.side
WHERE v.seq > f.seq AND v.seq < b.seq AND v.trader <> f.trader AND v.tx_hash NOT IN (f.tx_hash, b.tx_hash)
GROUP BY ALL
