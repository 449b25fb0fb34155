SELECT dex, if(flipped, token1, token0) AS base_token, if(flipped, token0, token1) AS quote_token,
       time_bucket(INTERVAL 5 MINUTE, block_ts) AS start_ts,
       sum(if(flipped, volume1, volume0)) AS base_volume, sum(if(flipped, volume0, volume1)) AS quote_volume,
       avg(if(flipped, 1 / price, price)) AS mean_price, if(flipped, stable0, stable1) AS in_dollars
FROM (SELECT *, stable0 AND NOT stable1 AS flipped FROM stored_trades)
GROUP BY ALL
