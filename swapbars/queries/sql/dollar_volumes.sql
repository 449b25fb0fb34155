WITH quotes AS (
    SELECT if(stable1, token0, token1) AS token, t, block_ts, arg_max(if(stable1, price, 1 / price), row_id) AS rate
    FROM priced_trades
    WHERE stable0 <> stable1
    GROUP BY ALL
)
SELECT row_id,
       CASE WHEN stable1 THEN 'stable1' WHEN stable0 THEN 'stable0'
            WHEN s.t - q1.t <= 3600 THEN 'rate1' WHEN s.t - q0.t <= 3600 THEN 'rate0' ELSE 'none'
       END AS valued_by,
       CASE valued_by WHEN 'stable1' THEN volume1 WHEN 'stable0' THEN volume0
                      WHEN 'rate1' THEN volume1 * q1.rate WHEN 'rate0' THEN volume0 * q0.rate
       END AS dollar_volume,
       CASE valued_by WHEN 'rate1' THEN q1.block_ts WHEN 'rate0' THEN q0.block_ts END AS quote_ts
FROM stored_trades s
ASOF LEFT JOIN quotes q1 ON q1.token = s.token1 AND q1.t <= s.t
ASOF LEFT JOIN quotes q0 ON q0.token = s.token0 AND q0.t <= s.t
