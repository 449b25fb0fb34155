SELECT dex, token0, token1, list(volume1 ORDER BY volume1) AS sizes FROM stored_trades WHERE volume1 > 0 GROUP BY ALL
