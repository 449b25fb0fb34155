SELECT tx_hash, log_index, block_number, pool_address AS address, signed0::VARCHAR AS amount0,
       signed1::VARCHAR AS amount1, w2::VARCHAR AS sqrt_price_x96, w3::VARCHAR AS liquidity,
       signed4::VARCHAR::INT AS tick, regexp_matches(concat_ws(' ', signed0, signed1, w2, w3), '[0-9]{39}') AS is_wide
FROM read_logs
WHERE v3_fault IS NULL AND topics[1] IN (SELECT swap_topic FROM protocols WHERE layout = 'v3')
