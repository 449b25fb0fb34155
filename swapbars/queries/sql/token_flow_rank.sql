WITH RECURSIVE edges AS MATERIALIZED (SELECT paid_token, received_token FROM sided_swaps),
nodes AS MATERIALIZED (
    SELECT token, (SELECT count(*) FROM edges WHERE received_token = token) AS n_in,
           (SELECT count(*) FROM edges WHERE paid_token = token) AS n_out, count(*) OVER () AS n
    FROM (SELECT paid_token AS token FROM edges UNION SELECT received_token FROM edges)
),
scores AS (
    SELECT *, 0 AS step, 1 / n AS score FROM nodes
    UNION ALL
    SELECT token, n_in, n_out, n, step + 1,
           0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(n_out = 0, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (
        SELECT received_token AS token, sum(score / n_out) AS inflow
        FROM edges JOIN scores ON scores.token = paid_token
        GROUP BY received_token
    ) USING (token)
    WHERE step < 20
)
SELECT token, n_in, n_out, score FROM scores WHERE step = 20
