SELECT tx_hash, log_index, block_number, pool_address AS address,
       w0::VARCHAR AS amount0_in, w1::VARCHAR AS amount1_in, w2::VARCHAR AS amount0_out, w3::VARCHAR AS amount1_out,
       '0x' || right(topics[2], 40) AS sender, '0x' || right(topics[3], 40) AS recipient,
       regexp_matches(concat_ws(' ', w0, w1, w2, w3), '[0-9]{39}') AS is_wide
FROM read_logs
WHERE v2_fault IS NULL AND topics[1] IN (SELECT swap_topic FROM protocols WHERE layout = 'v2')
