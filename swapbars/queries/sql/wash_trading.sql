WITH accounts AS (
    SELECT pool_address, trader, trade_date, count(*) FILTER (side = 'buy') AS n_buys,
           count(*) FILTER (side = 'sell') AS n_sells,
           sum(if(side = 'buy', volume0, 0)) AS bought0, sum(if(side = 'sell', volume0, 0)) AS sold0
    FROM log_trades
    GROUP BY ALL
)
SELECT *, (bought0 + sold0) / sum(bought0 + sold0) OVER (PARTITION BY pool_address, trade_date) AS volume_share
FROM accounts
QUALIFY trader IS NOT NULL AND n_buys >= 2 AND n_sells >= 2 AND abs(bought0 - sold0) <= 0.02 * (bought0 + sold0)
