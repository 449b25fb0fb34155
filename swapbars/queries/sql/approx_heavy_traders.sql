SELECT dex, trader, sum(count(*)) OVER (PARTITION BY dex)::BIGINT AS dex_swaps, count(*) AS approx_swaps
FROM log_swaps
WHERE trader IS NOT NULL
GROUP BY dex, trader
QUALIFY approx_swaps * 200 >= dex_swaps
