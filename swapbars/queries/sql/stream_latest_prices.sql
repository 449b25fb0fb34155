SELECT pool_address, dex, tx_hash, block_number, log_index, block_ts, price, lag(price) OVER pool AS previous_price
FROM log_trades
WHERE price IS NOT NULL
WINDOW pool AS (PARTITION BY pool_address ORDER BY seq)
QUALIFY lead(seq) OVER pool IS NULL
