WITH held AS (
    SELECT dex, token0, token1, price, t,
           coalesce(lead(t) OVER (PARTITION BY dex, token0, token1 ORDER BY seq), t - t % 3600 + 3600) AS until
    FROM priced_trades
),
pieces AS (
    SELECT *, least(until, hour + 3600) - greatest(t, hour) AS seconds
    FROM (SELECT *, unnest(range(t - t % 3600, until, 3600)) AS hour FROM held WHERE until > t)
)
SELECT dex, token0, token1, make_timestamp(hour * 1000000) AS start_ts, sum(seconds)::BIGINT AS covered_seconds,
       sum(price * seconds) / sum(seconds) AS twap
FROM pieces
GROUP BY ALL
