WITH hours AS (
    SELECT dex, token0, token1, date_trunc('hour', block_ts) AS start_ts, count(*) AS n FROM stored_trades GROUP BY ALL
),
grid AS (
    SELECT *, TIMESTAMP '2026-03-01' + to_hours(unnest(range(23))) AS start_ts
    FROM (SELECT DISTINCT dex, token0, token1 FROM hours WHERE start_ts < '2026-03-01')
),
before AS (SELECT * REPLACE (start_ts + INTERVAL 1 HOUR AS start_ts) FROM hours)
SELECT grid.*, coalesce(hours.n, 0) AS n_trades, coalesce(before.n, 0) AS previous_trades
FROM grid
LEFT JOIN hours USING (dex, token0, token1, start_ts)
LEFT JOIN before USING (dex, token0, token1, start_ts)
