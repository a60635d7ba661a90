SELECT transfer_id, count(*) FILTER (request_type = 'READ') AS n_attempts,
    count(*) FILTER (request_type = 'COMMIT') AS n_commits,
    count(*) FILTER (request_type = 'COMMIT' AND status = 412) AS n_rejected,
    count(*) FILTER (timed_out) AS n_timeouts, min(sent_ms) AS started_ms,
    min(answered_ms) FILTER (request_type = 'COMMIT' AND status = 200) AS committed_ms,
    committed_ms - started_ms AS duration_ms
FROM ({{answered_calls}}) WHERE transfer_id IS NOT NULL GROUP BY transfer_id
