WITH per_dex AS (
    SELECT dex, token0, token1, time_bucket(INTERVAL 5 MINUTE, block_ts) AS start_ts, count(*) AS n,
           sum(volume0) AS v0, sum(volume1) AS v1, list(price) AS prices,
           sha256(string_agg(tx_hash, '' ORDER BY seq)) AS inner_digest
    FROM stored_trades
    GROUP BY ALL
)
SELECT token0, token1, start_ts, count(*) AS n_dexes, sum(n)::BIGINT AS n_trades,
       sum(v0) AS volume0, sum(v1) AS volume1,
       list_avg(flatten(list(prices))) AS mean_price, sha256(string_agg(inner_digest, '' ORDER BY dex)) AS digest
FROM per_dex
GROUP BY ALL
