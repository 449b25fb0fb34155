WITH lines AS (
    SELECT line_id, split_part(file_name, '-', 1) AS dex, file_name[strpos(file_name, '-') + 1:-5] AS pair_label,
           if(ends_with(line_text, chr(13)), left(line_text, -1), line_text) AS line
    FROM swap_file_lines
),
judged AS (
    SELECT *, string_split(line, ',') AS cells, try_strptime(cells[-1], '%Y-%m-%d %H:%M:%S') AS parsed_ts,
           CASE WHEN layout IS NULL OR layout NOT IN ('v2', 'v3') THEN 'unknown_dex'
                WHEN len(cells) <> if(layout = 'v2', 8, 7) THEN 'bad_field_count'
                WHEN NOT regexp_full_match(cells[1], '(0x)?[0-9a-f]{64}') THEN 'bad_hash'
                WHEN cells[-1] <> coalesce(strftime(parsed_ts, '%Y-%m-%d %H:%M:%S'), '') THEN 'bad_time'
           END AS reject_reason,
           list_transform(cells, lambda cell: if(regexp_full_match(cell, '-?[0-9]{1,78}'), cell, NULL)) AS numbers,
           if(reject_reason IS NULL AND layout = 'v2', numbers, NULL) AS v2,
           if(reject_reason IS NULL AND layout = 'v3', numbers, NULL) AS v3
    FROM lines LEFT JOIN protocols USING (dex)
    WHERE line <> '' AND NOT starts_with(line, 'transactionHash,')
)
SELECT line_id, dex, pair_label, if(reject_reason IS NULL, right(cells[1], 64), NULL) AS tx_hash,
       if(reject_reason IS NULL, parsed_ts, NULL) AS block_ts,
       v2[2] AS amount0_in, v2[3] AS amount1_in, v2[4] AS amount0_out, v2[5] AS amount1_out,
       v3[2] AS amount0, v3[3] AS amount1, reject_reason
FROM judged
