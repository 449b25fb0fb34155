SELECT dex, token0, token1, interval_seconds, make_timestamp((t - t % interval_seconds) * 1000000) AS start_ts,
       count(*) AS n_trades, arg_min(price, seq) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, seq) AS close, sum(volume0) AS volume0, sum(volume1) AS volume1,
       sha256(sha256(string_agg(tx_hash, '' ORDER BY seq))) AS digest
FROM (SELECT *, unnest([60, 3600, 86400])::BIGINT AS interval_seconds FROM stored_trades)
GROUP BY ALL
