WITH RECURSIVE log AS ({{request_log}}), {{validation}}
SELECT (floor(commit_ms / 5000)::BIGINT + ahead) * 5000 AS window_end_ms,
    count(*) FILTER (status = 200) / 30 AS committed_per_sec,
    count(*) FILTER (status = 412) / 30 AS rejected_per_sec,
    count(*) FILTER (reason = 'NO_READ') AS n_no_read,
    count(*) FILTER (reason = 'STALE_READ') AS n_stale_read,
    count(*) FILTER (reason = 'WRITE_CONFLICT') AS n_write_conflict
FROM verdicts, range(1, 7) slides(ahead) GROUP BY window_end_ms
