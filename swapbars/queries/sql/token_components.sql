WITH RECURSIVE links AS (
    SELECT token0 AS a, token1 AS b FROM pool_contracts UNION SELECT token1, token0 FROM pool_contracts
),
labels (token, component) USING KEY (token) AS (
    SELECT token, token FROM (SELECT a AS token FROM links UNION SELECT address FROM tokens)
    UNION ALL
    SELECT links.b, min(changed.component)
    FROM labels changed JOIN links ON links.a = changed.token JOIN recurring.labels known ON known.token = links.b
    WHERE changed.component < known.component
    GROUP BY links.b
)
SELECT token, component, count(*) OVER market AS n_tokens,
       sum((SELECT count(*) FROM pool_contracts WHERE token0 = token)) OVER market::BIGINT AS n_pools,
       bool_or(coalesce(is_stable, false)) OVER market AS has_stable
FROM labels LEFT JOIN tokens ON address = token
WINDOW market AS (PARTITION BY component)
