WITH kept AS (
    SELECT * FROM bar_batches
    QUALIFY row_number() OVER (
        PARTITION BY symbol0, symbol1, epoch(end_ts) - epoch(start_ts), digest ORDER BY run_no, row_id
    ) = 1
)
SELECT row_id, run_no, dex, symbol0, symbol1, make_timestamp(epoch_us(start_ts)) AS start_ts,
       make_timestamp(epoch_us(end_ts)) AS end_ts, digest, volume0, volume1, volume, price,
       lead(row_id) OVER (PARTITION BY symbol0, symbol1, dex, start_ts, end_ts ORDER BY run_no, row_id)
           IS NOT NULL AS stale
FROM kept
