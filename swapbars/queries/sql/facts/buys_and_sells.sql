SELECT trader, token0, token1, decimals0, decimals1, side, net0::VARCHAR AS net0, net1::VARCHAR AS net1, seq
FROM log_trades
WHERE side IS NOT NULL AND trader IS NOT NULL
