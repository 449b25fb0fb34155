WITH traded AS (
    SELECT dex, token0, token1, t // 3600 AS hour, arg_min(price, seq) AS o, max(price) AS h, min(price) AS l,
           arg_max(price, seq) AS c, sum(volume1) AS v
    FROM priced_trades
    GROUP BY ALL
),
grid AS (
    SELECT dex, token0, token1, unnest(generate_series(min(hour), max(hour))) AS hour
    FROM traded
    GROUP BY dex, token0, token1
),
carried AS (
    SELECT grid.*, o, h, l, c, v, grid.hour - traded.hour AS idle
    FROM grid ASOF JOIN traded USING (dex, token0, token1, hour)
)
SELECT dex, token0, token1, make_timestamp(hour * 3600000000) AS start_ts, if(idle = 0, o, c) AS open,
       if(idle = 0, h, c) AS high, if(idle = 0, l, c) AS low, c AS close,
       if(idle = 0, v, 0) AS volume1, idle AS hours_idle
FROM carried
