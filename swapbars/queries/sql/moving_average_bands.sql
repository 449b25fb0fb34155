SELECT *, count(*) OVER recent AS n_bars, avg(close) OVER recent AS average,
       avg(close) OVER recent + 2 * stddev_pop(close) OVER recent AS upper_band,
       avg(close) OVER recent - 2 * stddev_pop(close) OVER recent AS lower_band
FROM five_minute_closes
WINDOW recent AS (PARTITION BY dex, token0, token1 ORDER BY start_ts ROWS 19 PRECEDING)
