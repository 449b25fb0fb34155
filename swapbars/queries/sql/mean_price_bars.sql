SELECT dex, token0, token1, time_bucket(INTERVAL 5 MINUTE, block_ts) AS start_ts,
       time_bucket(INTERVAL 5 MINUTE, block_ts) + INTERVAL 5 MINUTE AS end_ts, symbol0, symbol1,
       sum(volume1) AS volume, avg(price) AS price, sha256(sha256(string_agg(tx_hash, '' ORDER BY seq))) AS digest
FROM stored_trades
GROUP BY ALL
