SELECT dex, token0, token1, start_ts,
       close > (1 + 1e-9) * lag(close) OVER (PARTITION BY dex, token0, token1 ORDER BY start_ts) AS went_up
FROM five_minute_closes
QUALIFY went_up IS NOT NULL AND start_ts >= '2026-03-01'
