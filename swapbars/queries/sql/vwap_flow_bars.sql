SELECT dex, token0, token1, time_bucket(INTERVAL 15 MINUTE, block_ts) AS start_ts, count(*) AS n_trades,
       sum(volume1) FILTER (price IS NOT NULL) / sum(volume0) FILTER (price IS NOT NULL) AS vwap,
       count(*) FILTER (side = 'buy') AS n_buys, count(*) FILTER (side = 'sell') AS n_sells,
       coalesce(sum(volume0) FILTER (side = 'buy'), 0) AS buy_volume0,
       coalesce(sum(volume0) FILTER (side = 'sell'), 0) AS sell_volume0
FROM stored_trades
GROUP BY ALL
