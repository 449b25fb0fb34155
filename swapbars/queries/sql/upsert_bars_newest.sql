SELECT row_id, run_no, dex, symbol0, symbol1, make_timestamp(epoch_us(start_ts)) AS start_ts,
       make_timestamp(epoch_us(end_ts)) AS end_ts, digest, volume0, coalesce(volume1, volume) AS volume1, price
FROM bar_batches
QUALIFY row_number() OVER (PARTITION BY dex, symbol0, symbol1, start_ts, end_ts ORDER BY run_no DESC, row_id DESC) = 1
