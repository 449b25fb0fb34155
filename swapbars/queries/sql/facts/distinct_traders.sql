SELECT dex, token0, token1, trade_date, count(*) AS n_swaps, count(DISTINCT trader) AS n_traders
FROM log_swaps
WHERE t IS NOT NULL AND trader IS NOT NULL
GROUP BY dex, token0, token1, ROLLUP (trade_date)
