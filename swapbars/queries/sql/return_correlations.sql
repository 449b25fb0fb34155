WITH hourly AS (
    SELECT token0, token1, t // 3600 AS hour, arg_max(price, seq) AS close FROM priced_trades GROUP BY ALL
),
gains AS (
    SELECT b.token0, b.token1, b.hour, ln(b.close / a.close) AS gain
    FROM hourly a JOIN hourly b ON b.token0 = a.token0 AND b.token1 = a.token1 AND b.hour = a.hour + 1
),
busiest AS (SELECT token0, token1 FROM priced_trades GROUP BY ALL ORDER BY count(*) DESC, token0, token1 LIMIT 1),
leader AS (SELECT hour, gain AS market FROM gains JOIN busiest USING (token0, token1))
SELECT token0, token1, count(*) AS n_hours,
       if(least(stddev_pop(gain), stddev_pop(market)) >= 1e-8, corr(gain, market), NULL) AS correlation,
       if(least(stddev_pop(gain), stddev_pop(market)) >= 1e-8, regr_slope(gain, market), NULL) AS beta
FROM gains JOIN leader USING (hour)
GROUP BY ALL
HAVING count(*) >= 5
