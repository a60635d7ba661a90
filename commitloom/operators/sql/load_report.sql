WITH calls AS ({{answered_calls}}),
events AS (
    SELECT answered_ms AS ms, status, NULL AS latency_ms
    FROM calls WHERE request_type = 'COMMIT' AND status IN (200, 412)
    UNION ALL
    SELECT min(answered_ms) FILTER (request_type = 'COMMIT' AND status = 200) AS done_ms, NULL,
        done_ms - min(sent_ms)
    FROM calls WHERE transfer_id IS NOT NULL GROUP BY transfer_id HAVING done_ms IS NOT NULL
),
windows AS (
    SELECT (floor(ms / 5000)::BIGINT + ahead) * 5000 AS window_end_ms,
        count(*) FILTER (status = 200) / 30 AS committed_per_sec,
        count(*) FILTER (status = 412) / 30 AS rejected_per_sec,
        count(latency_ms) AS n_completed,
        coalesce(avg(latency_ms), 0) AS latency_avg,
        coalesce(stddev_samp(latency_ms), 0) AS latency_stddev,
        list(latency_ms ORDER BY latency_ms) FILTER (latency_ms IS NOT NULL) AS ranked
    FROM events, range(1, 7) slides(ahead) GROUP BY window_end_ms
),
ranks AS (
    SELECT *,
        [least(greatest(q * (n_completed + 1), 1), n_completed) FOR q IN [0.5, 0.99, 0.999]] ranks
    FROM windows
),
quantiles AS (
    SELECT *, [
        coalesce(ranked[floor(r)::INT] * (1 - r % 1) + ranked[ceil(r)::INT] * (r % 1), 0)::DOUBLE
        FOR r IN ranks
    ] AS q
    FROM ranks
)
SELECT * EXCLUDE (ranked, ranks, q), q[1] AS latency_p50, q[2] AS latency_p99, q[3] AS latency_p999
FROM quantiles
