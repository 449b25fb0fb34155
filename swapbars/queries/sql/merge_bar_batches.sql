WITH kept AS (
    SELECT * FROM bar_batches
    WHERE symbol0 IS NOT NULL AND symbol1 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dex, symbol0, symbol1, start_ts, end_ts
                               ORDER BY run_no DESC, row_id DESC) = 1
)
SELECT symbol0, symbol1, make_timestamp(epoch_us(start_ts)) AS start_ts, make_timestamp(epoch_us(end_ts)) AS end_ts,
       count(*) AS n_bars, sum(coalesce(volume0, 0)) AS volume0, sum(coalesce(volume1, volume, 0)) AS volume1,
       sha256(string_agg(digest, '' ORDER BY dex)) AS digest
FROM kept
GROUP BY ALL
