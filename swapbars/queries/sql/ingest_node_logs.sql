WITH entries AS (
    SELECT reply_id, unnest(items) AS entry, generate_subscripts(items, 1) AS entry_no
    FROM (SELECT reply_id, result -> '$[*]' AS items FROM replies WHERE successful AND rpc_method = 'eth_getLogs')
),
logs AS (
    SELECT reply_id, entry_no, lower(entry ->> 'transactionHash') AS tx_hash,
           try_cast(regexp_extract(entry ->> 'logIndex', '^0x[0-9a-fA-F]+$') AS BIGINT) AS log_index,
           try_cast(regexp_extract(entry ->> 'blockNumber', '^0x[0-9a-fA-F]+$') AS BIGINT) AS block_number,
           lower(entry ->> 'address') AS address,
           lower(array_to_string(try_cast(entry -> 'topics' AS VARCHAR[]), ',')) AS topics,
           lower(entry ->> 'data') AS data
    FROM entries
),
headers AS (
    SELECT try_cast(regexp_extract(result ->> 'number', '^0x[0-9a-fA-F]+$') AS BIGINT) AS block_number,
           arg_max_null(try_cast(regexp_extract(result ->> 'timestamp', '^0x[0-9a-fA-F]+$') AS BIGINT), reply_id) AS t
    FROM replies
    WHERE successful AND rpc_method = 'eth_getBlockByNumber'
    GROUP BY ALL
)
SELECT tx_hash, log_index, block_number, make_timestamp(t * 1000000) AS block_ts, address, topics, data
FROM logs LEFT JOIN headers USING (block_number)
WHERE tx_hash IS NOT NULL AND log_index IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tx_hash, log_index ORDER BY reply_id DESC, entry_no DESC) = 1
