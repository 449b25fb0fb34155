WITH RECURSIVE rates AS (
    SELECT token1 AS paid, token0 AS got, stable1 AS paid_stable, stable0 AS got_stable, volume0 / volume1 AS rate
    FROM stored_trades WHERE side = 'buy'
    UNION ALL
    SELECT token0, token1, stable0, stable1, volume1 / volume0 FROM stored_trades WHERE side = 'sell'
),
steps AS MATERIALIZED (
    SELECT paid, got, got_stable, list(rate ORDER BY rate)[(count(*) + 1) // 2] AS rate
    FROM rates
    WHERE NOT paid_stable
    GROUP BY paid, got, got_stable
    HAVING count(*) >= 3
),
routes AS (
    SELECT paid AS token, rate, 1 AS n_steps FROM steps WHERE got_stable
    UNION ALL
    SELECT paid, steps.rate * routes.rate, n_steps + 1 FROM routes JOIN steps ON got = token WHERE n_steps < 4
)
SELECT token, max(rate) AS best_rate, max(rate) FILTER (n_steps = 1) AS direct_rate, min(n_steps) AS fewest_steps
FROM routes
GROUP BY token
