WITH coerced AS (
    SELECT row_id, layout, nullif(regexp_extract(COLUMNS('^amount.*'), '^-?[0-9]{1,78}$'), '')
    FROM stored_swaps JOIN known_pools USING (pool_address)
)
SELECT * EXCLUDE (layout),
       CASE layout WHEN 'v2' THEN 4 - list_count([amount0_in, amount1_in, amount0_out, amount1_out])
                   ELSE 2 - list_count([amount0, amount1])
       END::INT AS n_bad
FROM coerced
