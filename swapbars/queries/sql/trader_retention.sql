WITH visits AS (
    SELECT dex, trader, trade_date, min(trade_date) OVER (PARTITION BY dex, trader) AS cohort_date
    FROM log_swaps
    WHERE t IS NOT NULL AND trader IS NOT NULL
),
cohorts AS (SELECT dex, cohort_date, count(DISTINCT trader) AS cohort_size FROM visits GROUP BY ALL)
SELECT dex, cohort_date, (trade_date - cohort_date)::INT AS days_later,
       count(DISTINCT trader) AS n_traders, cohort_size,
       count(DISTINCT trader) / cohort_size AS retention
FROM visits JOIN cohorts USING (dex, cohort_date)
GROUP BY dex, cohort_date, trade_date, cohort_size
