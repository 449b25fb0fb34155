-- The shared vocabulary. Times are whole seconds since 1970 (t) or UTC timestamps without a zone.
WITH
catalog_cells AS (
    SELECT nullif(dex, '') AS dex,
           nullif(regexp_extract(lower(trim(factory_address, ' ')), '^0x[0-9a-f]{40}$'), '') AS factory_address,
           try_cast(regexp_extract(get_function,
               '^factory_contract\.functions\.getPool\(tokenA, tokenB, (500|3000|10000)\)\.call\(\)$',
               1) AS INT) AS fee,
           CASE WHEN fee IS NOT NULL THEN 'getPool'
                WHEN get_function = 'factory_contract.functions.getPair(tokenA, tokenB).call()' THEN 'getPair'
           END AS method,
           CASE WHEN json_valid(factory_abi) THEN factory_abi END::JSON AS abi,
           CASE WHEN json_type(abi) = 'ARRAY'
                 AND len(list_filter(json_type(abi, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
                THEN json_array_length(abi)::INT
           END AS n_abi_entries
    FROM factories
),
catalog_rows AS (
    SELECT dex, factory_address, method, fee, n_abi_entries,
           CASE WHEN dex IS NULL THEN 'no_dex'
                WHEN factory_address IS NULL THEN 'bad_address'
                WHEN method IS NULL THEN 'bad_call'
                WHEN n_abi_entries IS NULL OR NOT list_contains(abi ->> '$[*].name', method) THEN 'bad_abi'
           END AS reject_reason
    FROM catalog_cells
),
pair_rows AS (
    SELECT nullif(regexp_extract(lower(trim(token_a, ' ')), '^0x[0-9a-f]{40}$'), '') AS token_a,
           nullif(regexp_extract(lower(trim(token_b, ' ')), '^0x[0-9a-f]{40}$'), '') AS token_b,
           nullif(token_a_name, '') AS token_a_name,
           nullif(token_b_name, '') AS token_b_name
    FROM token_pairs
),
probes AS (
    SELECT f.dex, f.factory_address, f.fee, p.*,
           nullif(nullif(trim(r.pool_address, ' '), ''), '0x' || repeat('0', 40)) AS pool_address
    FROM catalog_rows f
    JOIN pair_rows p ON f.reject_reason IS NULL AND p.token_a IS NOT NULL AND p.token_b IS NOT NULL
    LEFT JOIN pool_registry r
           ON r.factory_address = f.factory_address AND r.fee IS NOT DISTINCT FROM f.fee
          AND r.token0 = least(p.token_a, p.token_b) AND r.token1 = greatest(p.token_a, p.token_b)
),
described_pools AS (
    SELECT p.*, layout, swap_topic,
           a.symbol AS symbol0, a.decimals AS decimals0, a.is_stable AS stable0,
           b.symbol AS symbol1, b.decimals AS decimals1, b.is_stable AS stable1
    FROM pool_contracts p
    LEFT JOIN protocols USING (dex)
    LEFT JOIN tokens a ON a.address = p.token0
    LEFT JOIN tokens b ON b.address = p.token1
),
known_pools AS (
    SELECT * FROM described_pools WHERE layout IN ('v2', 'v3')
),
timeline AS (
    SELECT block_number, epoch(block_ts)::BIGINT AS t, make_timestamp(epoch_us(block_ts)) AS block_ts
    FROM chain_blocks
),
period_blocks AS (
    SELECT coalesce(min(block_number) FILTER (block_ts >= '2026-03-02'), max(block_number) + 1) AS first_block,
           coalesce(min(block_number) FILTER (block_ts >= '2026-03-06'), max(block_number) + 1) AS last_block
    FROM timeline
),
distinct_logs AS (
    SELECT DISTINCT tx_hash[3:] AS tx_hash, log_index, block_number, lower(address) AS pool_address, topics, data,
           epoch(seen_at)::BIGINT AS seen,
           coalesce(regexp_full_match(data, '0x([0-9a-fA-F]{2})*'), false) AS well_formed
    FROM chain_logs
),
-- A word is the sum of its eight 32-bit pieces, each of which a double holds exactly.
word_pieces AS (
    SELECT tx_hash, log_index, k // 8 AS word,
           (try_cast('0x' || substr(data, 3 + 8 * k, 8) AS UBIGINT) * pow(2, 32 * (7 - k % 8)))::BIGNUM AS piece
    FROM (SELECT *, unnest(range(8 * least(5, (length(data) - 2) // 64))) AS k FROM distinct_logs WHERE well_formed)
),
log_words AS (
    SELECT tx_hash, log_index,
           sum(piece) FILTER (word = 0) AS w0, sum(piece) FILTER (word = 1) AS w1, sum(piece) FILTER (word = 2) AS w2,
           sum(piece) FILTER (word = 3) AS w3, sum(piece) FILTER (word = 4) AS w4
    FROM word_pieces
    GROUP BY ALL
),
read_logs AS (
    SELECT *,
           CASE WHEN w0 >= pow(2, 255)::BIGNUM THEN w0 - pow(2, 256)::BIGNUM ELSE w0 END AS signed0,
           CASE WHEN w1 >= pow(2, 255)::BIGNUM THEN w1 - pow(2, 256)::BIGNUM ELSE w1 END AS signed1,
           CASE WHEN w4 >= pow(2, 255)::BIGNUM THEN w4 - pow(2, 256)::BIGNUM ELSE w4 END AS signed4,
           CASE WHEN NOT well_formed THEN 'bad_payload'
                WHEN w3 IS NULL THEN 'short_payload'
                WHEN len(topics) < 3 THEN 'missing_topics'
                WHEN block_number IS NULL THEN 'no_block'
           END AS v2_fault,
           CASE WHEN NOT well_formed THEN 'bad_payload'
                WHEN w4 IS NULL THEN 'short_payload'
                WHEN w2 >= pow(2, 160)::BIGNUM OR w3 >= pow(2, 128)::BIGNUM
                  OR signed4::DOUBLE NOT BETWEEN -8388608 AND 8388607 THEN 'out_of_range'
                WHEN block_number IS NULL THEN 'no_block'
           END AS v3_fault
    FROM distinct_logs LEFT JOIN log_words USING (tx_hash, log_index)
),
swap_logs AS (
    SELECT *, CASE layout WHEN 'v2' THEN v2_fault ELSE v3_fault END AS fault
    FROM read_logs JOIN known_pools USING (pool_address)
    WHERE topics[1] = swap_topic
),
log_swaps AS (
    SELECT *, row_number() OVER (ORDER BY block_number, log_index, tx_hash) AS seq,
           block_ts::DATE AS trade_date,
           '0x' || right(topics[3], 40) AS trader,
           CASE layout WHEN 'v3' THEN signed4::VARCHAR END::INT AS tick,
           CASE layout WHEN 'v2' THEN w0 - w2 ELSE signed0 END AS net0,
           CASE layout WHEN 'v2' THEN w1 - w3 ELSE signed1 END AS net1,
           ltrim(CASE layout WHEN 'v2' THEN w0 + w2 ELSE signed0 END::VARCHAR, '-') AS gross0,
           ltrim(CASE layout WHEN 'v2' THEN w1 + w3 ELSE signed1 END::VARCHAR, '-') AS gross1,
           (gross0 || 'e-' || decimals0)::DOUBLE AS volume0,
           (gross1 || 'e-' || decimals1)::DOUBLE AS volume1,
           CASE WHEN volume0 > 0 AND volume1 > 0 THEN volume1 / volume0 END AS price,
           CASE WHEN net0::DOUBLE < 0 AND net1::DOUBLE > 0 THEN 'buy'
                WHEN net1::DOUBLE < 0 AND net0::DOUBLE > 0 THEN 'sell'
           END AS side
    FROM swap_logs LEFT JOIN timeline USING (block_number)
    WHERE fault IS NULL
),
sided_swaps AS (
    SELECT *, if(side = 'buy', token1, token0) AS paid_token, if(side = 'buy', token0, token1) AS received_token,
           if(side = 'buy', net1, net0) AS paid, -if(side = 'buy', net0, net1) AS received
    FROM log_swaps
    WHERE side IS NOT NULL
),
log_trades AS (
    SELECT * FROM log_swaps WHERE t IS NOT NULL AND decimals0 IS NOT NULL AND decimals1 IS NOT NULL
),
stored_amounts AS (
    SELECT row_id, right(tx_hash, 64) AS tx_hash, p.*,
           epoch(block_ts)::BIGINT AS t, make_timestamp(epoch_us(block_ts)) AS block_ts,
           if(regexp_full_match(COLUMNS('^amount.*'), '-?[0-9]{1,78}'), COLUMNS('^amount.*'), '0')::BIGNUM
    FROM stored_swaps JOIN known_pools p USING (pool_address)
),
saved_swaps AS (
    SELECT *, row_number() OVER (ORDER BY t, row_id) AS seq,
           block_ts::DATE AS trade_date,
           CASE layout WHEN 'v2' THEN amount0_in - amount0_out ELSE amount0 END::DOUBLE AS net0,
           CASE layout WHEN 'v2' THEN amount1_in - amount1_out ELSE amount1 END::DOUBLE AS net1,
           CASE layout WHEN 'v2' THEN abs(amount0_in::DOUBLE) + abs(amount0_out::DOUBLE) ELSE abs(amount0::DOUBLE)
           END / pow(10, decimals0) AS volume0,
           CASE layout WHEN 'v2' THEN abs(amount1_in::DOUBLE) + abs(amount1_out::DOUBLE) ELSE abs(amount1::DOUBLE)
           END / pow(10, decimals1) AS volume1,
           CASE WHEN volume0 > 0 AND volume1 > 0 THEN volume1 / volume0 END AS price,
           CASE WHEN net0 < 0 AND net1 > 0 THEN 'buy' WHEN net1 < 0 AND net0 > 0 THEN 'sell' END AS side
    FROM stored_amounts
),
stored_trades AS (
    SELECT * FROM saved_swaps WHERE t IS NOT NULL AND decimals0 IS NOT NULL AND decimals1 IS NOT NULL
),
priced_trades AS (
    SELECT * FROM stored_trades WHERE price IS NOT NULL
),
five_minute_closes AS (
    SELECT dex, token0, token1, time_bucket(INTERVAL 5 MINUTE, block_ts) AS start_ts, arg_max(price, seq) AS close
    FROM priced_trades
    GROUP BY ALL
),
replies AS (
    SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body END::JSON -> '$.result' AS result,
           coalesce(json_type(result) <> 'NULL', false) AS successful
    FROM node_replies
)
