WITH entries AS (
    SELECT reply_id, unnest(items) AS entry, generate_subscripts(items, 1) AS entry_no
    FROM (SELECT reply_id, result -> '$[*]' AS items FROM replies WHERE successful AND rpc_method = 'eth_getLogs')
),
logs AS (
    SELECT reply_id, entry_no, lower(entry ->> 'transactionHash') AS tx_hash,
           try_cast(regexp_extract(entry ->> 'logIndex', '^0x[0-9a-fA-F]+$') AS BIGINT) AS log_index,
           try_cast(regexp_extract(entry ->> 'blockNumber', '^0x[0-9a-fA-F]+$') AS BIGINT) AS block_number,
           lower(entry ->> 'address') AS address
    FROM entries
),
headers AS (
    SELECT try_cast(regexp_extract(result ->> 'number', '^0x[0-9a-fA-F]+$') AS BIGINT) AS block_number,
           arg_max_null(try_cast(regexp_extract(result ->> 'timestamp', '^0x[0-9a-fA-F]+$') AS BIGINT), reply_id) AS t
    FROM replies
    WHERE successful AND rpc_method = 'eth_getBlockByNumber'
    GROUP BY ALL
),
final_logs AS (
    SELECT address, block_number, t
    FROM logs LEFT JOIN headers USING (block_number)
    WHERE tx_hash IS NOT NULL AND log_index IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tx_hash, log_index ORDER BY reply_id DESC, entry_no DESC) = 1
),
requests AS (
    SELECT reply_id, address, from_block, to_block, successful
    FROM replies
    WHERE rpc_method = 'eth_getLogs' AND address IS NOT NULL AND from_block <= to_block
),
asked AS (
    SELECT address, successful, unnest(generate_series(from_block, to_block)) AS block_number,
           CASE WHEN EXISTS (FROM requests e WHERE e.address = r.address AND e.reply_id < r.reply_id
                                               AND e.from_block <= r.from_block AND e.to_block >= r.to_block) THEN 3
                WHEN from_block <= 41416000 THEN 1
                ELSE 2
           END AS fetch_no
    FROM requests r
),
firsts AS (
    SELECT address, block_number, min(fetch_no) FILTER (successful) AS fetch_no FROM asked GROUP BY ALL
),
runs AS (
    SELECT *, block_number - row_number() OVER (PARTITION BY address, fetch_no ORDER BY block_number) AS run FROM firsts
)
SELECT address, min(block_number) AS from_block, max(block_number) AS to_block, fetch_no,
       count(final_logs.address) AS n_logs, count(final_logs.address) FILTER (t IS NULL) AS n_untimed
FROM runs LEFT JOIN final_logs USING (address, block_number)
GROUP BY address, fetch_no, run
