WITH moves AS (
    SELECT *, ln(close / lag(close) OVER day) AS gain, close / max(close) OVER day AS to_peak
    FROM five_minute_closes
    WINDOW day AS (PARTITION BY dex, token0, token1, start_ts::DATE ORDER BY start_ts)
)
SELECT dex, token0, token1, start_ts::DATE AS trade_date, count(*) AS n_closes,
       if(sqrt(sum(gain * gain)) < 1e-8, 0, sqrt(sum(gain * gain))) AS volatility, min(to_peak) AS trough_ratio
FROM moves
GROUP BY ALL
HAVING count(*) >= 2
