SELECT (floor(epoch_us(received_at) / 5000000)::BIGINT + ahead) * 5000 AS window_end_ms,
    count(DISTINCT response_id) FILTER (status = 200) AS n_committed,
    count(DISTINCT response_id) FILTER (status = 412) AS n_rejected,
    n_committed / 30 AS committed_per_sec, n_rejected / 30 AS rejected_per_sec
FROM responses, range(1, 7) slides(ahead) WHERE status IN (200, 412) GROUP BY window_end_ms
