WITH swap_totals AS (
    SELECT dex, token0, token1, count(*) AS n_swaps, max(block_number) AS last_block FROM log_swaps GROUP BY ALL
),
bar_totals AS (
    SELECT dex, token0, token1, count(DISTINCT t // 3600) AS bars, count(*) AS n,
           sum(volume0) AS v0, sum(volume1) AS v1
    FROM log_trades
    GROUP BY ALL
)
SELECT swap_totals.*, coalesce(bars, 0) AS n_bars, coalesce(n, 0) AS n_trades,
       coalesce(v0, 0) AS volume0, coalesce(v1, 0) AS volume1
FROM swap_totals LEFT JOIN bar_totals USING (dex, token0, token1)
