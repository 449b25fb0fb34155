WITH judged AS (
    SELECT *, CASE WHEN token_a IS NULL THEN 'bad_token_a' WHEN token_b IS NULL THEN 'bad_token_b' END AS reject_reason,
           if(reject_reason IS NULL, least(token_a, token_b), NULL) AS token0,
           if(reject_reason IS NULL, greatest(token_a, token_b), NULL) AS token1
    FROM pair_rows
)
SELECT token_a, token_b, token_a_name, token_b_name, token0, token1,
       nullif(count(token0) OVER (PARTITION BY token0, token1), 0) AS n_requests, reject_reason
FROM judged
