WITH RECURSIVE hourly AS (
    SELECT dex, token0, token1, date_trunc('hour', block_ts) AS start_ts, arg_max(price, seq) AS close
    FROM priced_trades
    GROUP BY ALL
),
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY dex, token0, token1 ORDER BY start_ts) AS n FROM hourly
),
smoothed AS (
    SELECT *, close AS fast, close AS slow, 1::DOUBLE AS signal FROM numbered WHERE n = 1
    UNION ALL
    SELECT b.*, 2 / 13 * b.close + 11 / 13 * a.fast AS new_fast, 2 / 27 * b.close + 25 / 27 * a.slow AS new_slow,
           0.2 * new_fast / new_slow + 0.8 * a.signal
    FROM smoothed a JOIN numbered b ON b.dex = a.dex AND b.token0 = a.token0 AND b.token1 = a.token1 AND b.n = a.n + 1
)
SELECT dex, token0, token1, start_ts, close, fast AS ema_fast, slow AS ema_slow, fast / slow AS trend,
       signal AS trend_signal
FROM smoothed
