SELECT token0, token1, make_timestamp(start * 1000000) AS start_ts, make_timestamp((start + 3600) * 1000000) AS end_ts,
       count(*) AS n_trades, sum(volume0) AS volume0, sum(volume1) AS volume1,
       sum(volume1) FILTER (price IS NOT NULL) / sum(volume0) FILTER (price IS NOT NULL) AS vwap
FROM (SELECT *, t - t % 900 - unnest([0, 900, 1800, 2700]) AS start FROM log_trades)
GROUP BY ALL
