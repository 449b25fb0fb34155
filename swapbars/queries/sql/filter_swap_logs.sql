SELECT '0x' || tx_hash AS tx_hash, log_index, block_number, pool_address, dex, data
FROM swap_logs JOIN period_blocks ON block_number IS NULL OR block_number BETWEEN first_block AND last_block
