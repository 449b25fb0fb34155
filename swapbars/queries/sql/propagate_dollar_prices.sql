WITH RECURSIVE pairs AS (
    SELECT token0, token1, count(*) AS weight, arg_max(price, seq) AS price FROM priced_trades GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT token0 AS token, token1 AS via, weight, price AS factor FROM pairs
    UNION ALL
    SELECT token1, token0, weight, 1 / price FROM pairs
),
reached (token, hops, via_token, dollar_price) USING KEY (token) AS (
    SELECT address, 0, NULL::VARCHAR, 1::DOUBLE FROM tokens WHERE is_stable
    UNION ALL
    SELECT links.token, ring.hops + 1, links.via, ring.dollar_price * links.factor
    FROM reached ring JOIN links ON links.via = ring.token
    WHERE links.token NOT IN (SELECT token FROM recurring.reached)
    QUALIFY row_number() OVER (PARTITION BY links.token ORDER BY links.weight DESC, links.via) = 1
)
SELECT * FROM reached
