WITH answers AS (
    SELECT reply_id, address, call_name, (result ->> '$')[3:] AS digits,
           try_cast('0x' || digits[:64] AS BIGINT) AS word0, try_cast('0x' || digits[65:128] AS INT) AS word1
    FROM replies
    WHERE rpc_method = 'eth_call' AND address IS NOT NULL AND regexp_full_match(result ->> '$', '0x([0-9a-fA-F]{2})*')
),
latest AS (
    SELECT address,
           arg_max(try(decode(unhex(substr(digits, 129, 2 * word1::BIGINT)))), reply_id)
               FILTER (call_name = 'symbol' AND word0 = 32 AND length(digits) >= 128 + 2 * word1::BIGINT) AS new_symbol,
           arg_max(word0, reply_id)
               FILTER (call_name = 'decimals' AND length(digits) >= 64 AND word0 <= 255)::INT AS new_decimals
    FROM answers
    GROUP BY address
    HAVING new_symbol IS NOT NULL OR new_decimals IS NOT NULL
)
SELECT address, coalesce(new_symbol, t.symbol) AS symbol, coalesce(new_decimals, t.decimals) AS decimals,
       coalesce(t.is_stable, false) AS is_stable,
       CASE WHEN t.is_stable IS NULL THEN 'inserted'
            WHEN coalesce(new_symbol, t.symbol) IS DISTINCT FROM t.symbol THEN 'updated'
            WHEN coalesce(new_decimals, t.decimals) IS DISTINCT FROM t.decimals THEN 'updated'
            ELSE 'unchanged'
       END AS outcome
FROM tokens t FULL JOIN latest USING (address)
