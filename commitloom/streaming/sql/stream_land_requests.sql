SELECT floor(ms / 3600000)::BIGINT * 3600000 AS hour_ms,
    if(request_type IN ('READ', 'COMMIT'), request_type, 'UNKNOWN') AS request_type,
    count(*) AS n_requests, min(seq) AS min_seq, max(seq) AS max_seq,
    sum(coalesce(len(read_keys), 0))::BIGINT AS n_read_keys,
    sum(coalesce(len(writes), 0))::BIGINT AS n_writes
FROM ({{request_log}}) GROUP BY 1, 2
