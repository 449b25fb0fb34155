SELECT pool_address, date_trunc('hour', block_ts) AS start_ts, count(*) AS n_trades,
       min(tick) AS low_tick, max(tick) AS high_tick, arg_max(tick, seq) AS close_tick,
       arg_max(w3::VARCHAR, seq) AS close_liquidity,
       arg_max(pow(w2::DOUBLE / pow(2, 96), 2) * pow(10, decimals0 - decimals1), seq) AS spot_price
FROM log_trades
WHERE layout = 'v3'
GROUP BY ALL
