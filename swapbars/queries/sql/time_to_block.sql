SELECT make_timestamp(seen * 1000000) AS target_ts,
       coalesce(block_number, (SELECT max(block_number) + 1 FROM timeline)) AS block_number,
       block_ts, t - seen AS wait_seconds
FROM (SELECT DISTINCT epoch(seen_at)::BIGINT AS seen FROM chain_logs) ASOF LEFT JOIN timeline ON seen <= t
