WITH cells AS (
    SELECT row_id, pool_address,
           unnest(if(layout = 'v2', ['amount0_in', 'amount1_in', 'amount0_out', 'amount1_out'], ['amount0', 'amount1']))
               AS column_name,
           unnest(if(layout = 'v2', [amount0_in, amount1_in, amount0_out, amount1_out], [amount0, amount1])) AS cell
    FROM stored_swaps JOIN known_pools USING (pool_address)
),
judged AS (
    SELECT *, CASE WHEN coalesce(cell, '') = '' THEN 'missing'
                   WHEN NOT regexp_full_match(cell, '-?[0-9]{1,78}') THEN 'bad'
                   WHEN regexp_matches(cell, '[1-9][0-9]{38}') THEN 'wide'
              END AS fault
    FROM cells
)
SELECT pool_address, column_name, count(*) AS n_cells, count(*) FILTER (fault = 'missing') AS n_missing,
       count(*) FILTER (fault = 'bad') AS n_bad, count(*) FILTER (fault = 'wide') AS n_wide,
       min(row_id) FILTER (fault IS NOT NULL) AS first_row_id
FROM judged
GROUP BY ALL
HAVING count(fault) > 0
